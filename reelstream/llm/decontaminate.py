"""Finds test items inside training documents with an Aho-Corasick automaton.

Benchmark texts (questions and answers) are normalised to lower-case words and cut into windows of
consecutive words; an item shorter than a window is a window of its own. Each distinct benchmark
word becomes one symbol, so a document turns into one symbol per word and a match's position in the
symbols is its position in the original words. Every text is scanned once per automaton.
"""

import hashlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.llm.texts import ALPHANUMERIC, blocks, kept, struct_of

# Symbols start above the surrogates, so every one is a valid character; "\0" is any other word.
_FIRST_SYMBOL, _LAST_SYMBOL = 0xE000, 0x10FFFF
_OTHER = "\0"


def words_of(text: bytes) -> list:
    """Lower-case words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(ALPHANUMERIC).split()


class ItemWindows:
    """The windows of some benchmark items, and an automaton that finds them in a document."""

    def __init__(self, window: int):
        self.window, self.symbols, self.found_in, self.automaton = window, {}, {}, None

    def add(self, item_id: str, text: bytes) -> None:
        words = words_of(text)
        if words:
            symbols = "".join(self.symbols.setdefault(w, chr(_FIRST_SYMBOL + len(self.symbols))) for w in words)
            for i in range(max(1, len(words) - self.window + 1)):
                self.found_in.setdefault(symbols[i:i + self.window], set()).add(item_id)

    def scan(self, text: bytes):
        """(number of words, hit spans as [first, end) word positions, ids of items with a window in the text)."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for key, items in self.found_in.items():
                self.automaton.add_word(key, (len(key), items))
            self.automaton.make_automaton()
        n, spans, items, carried, get = 0, [], set(), "", self.symbols.get
        for block in blocks(text.translate(ALPHANUMERIC)):
            symbols = carried + "".join([get(w, _OTHER) for w in block.split()])
            first = n - len(carried)
            if self.found_in:
                for end, (length, found) in self.automaton.iter(symbols):
                    spans.append((first + end + 1 - length, first + end + 1))
                    items |= found
            n = first + len(symbols)
            carried = symbols[max(0, len(symbols) - self.window + 1):]
        return n, spans, items


def _item_groups(benchmark: DataFrame, id: str, text: str, window: int, words: int):
    """Reads the benchmark row by row into groups of about ``words`` words each."""
    group, size = ItemWindows(window), 0
    rows = benchmark.where(F.col(id).isNotNull()).select(F.col(id).cast("string"), F.col(text).cast("binary"))
    for item_id, value in rows.toLocalIterator():
        group.add(item_id, bytes(value or b""))
        size += len(value or b"") // 6 + 1
        if size >= words or len(group.symbols) > (_LAST_SYMBOL - _FIRST_SYMBOL) // 2:
            yield group
            group, size = ItemWindows(window), 0
    if size:
        yield group


def _merged(spans) -> list:
    """Disjoint spans that cover the same words, in order."""
    out = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _scanned(rows: DataFrame, group: ItemWindows, last: bool) -> DataFrame:
    """One pass over the texts: adds a group's hits to the rows, and sums them up after the last group."""
    sent = rows.sparkSession.sparkContext.broadcast((group.window, group.symbols, group.found_in))

    def scan(batches):
        windows = ItemWindows(sent.value[0])
        _, windows.symbols, windows.found_in = sent.value
        for batch in batches:
            results = []
            for value, spans, items in zip(*(batch.column(c) for c in ("text", "spans", "items"))):
                n, found, ids = windows.scan(value.as_py() or b"")
                results.append((n, _merged([*map(tuple, spans.as_py()), *found]), sorted({*items.as_py(), *ids})))
            columns = {"document": batch.column("document"), "n_words": pa.array([r[0] for r in results], pa.int64())}
            if last:
                columns["n_hit"] = pa.array([sum(b - a for a, b in r[1]) for r in results], pa.int64())
                columns["n_items"] = pa.array([len(r[2]) for r in results], pa.int64())
                columns["items_sha256"] = pa.array(
                    [hashlib.sha256(",".join(r[2]).encode()).hexdigest() for r in results], pa.string())
            else:
                columns["text"] = batch.column("text")
                columns["spans"] = pa.array([r[1] for r in results], pa.list_(pa.list_(pa.int64())))
                columns["items"] = pa.array([r[2] for r in results], pa.list_(pa.string()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(scan, f"document {kind}, n_words long, " + (
        "n_hit long, n_items long, items_sha256 string" if last
        else "text binary, spans array<array<long>>, items array<string>"))


def contamination(docs: DataFrame, benchmark: DataFrame, carry=("doc_id",), text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 13,
                  least_percent: int = 5, group_words: int = 200_000) -> DataFrame:
    """How much of each document lies inside benchmark windows.

    Returns one row per input row: ``document`` (a struct of the carried columns), n_words, n_hit
    (words inside any occurrence of a window), n_items and items_sha256 (items with an occurring
    window, ids sorted as strings and joined by commas) and contaminated (some word is hit, and
    hits make up at least ``least_percent`` of the words). A null text has no words; items without
    an id or words take no part; rows with the same item id are one item.

    An automaton holds about ``group_words`` benchmark words, which bounds what is sent to each
    worker. A larger benchmark takes several passes, each adding its hits to those before.
    """
    rows = docs.select(struct_of(docs, carry).alias("document"), F.col(text).cast("binary").alias("text"),
                       F.array().cast("array<array<long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    groups = _item_groups(benchmark, item_id, item_text, window, group_words)
    group = next(groups, ItemWindows(window))
    while group:
        following = next(groups, None)
        rows = _scanned(rows, group, last=following is None)
        if following:
            rows = kept(rows, "contamination")
        group = following
    return rows.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")))
