"""Exact token counts of whole texts from a two-tier table of pre-token lengths.

A text is cut at every single space between two visible characters. A byte-level BPE never joins
tokens across such a cut, so the counts of the pieces (each with its space) add up to the count of
the text. Pieces are looked up first in a broadcast table of frequent ones, then in a cache that
each Python worker keeps; only new pieces go through the tokenizer. No piece is ever shuffled.
"""

import heapq
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.llm.bpe import encoder
from reelstream.llm.texts import hash_sample

# A worker's cache is emptied at this many pieces; longer pieces are never kept.
CACHE_PIECES = 1_000_000
LONGEST_KEPT = 64
# Long texts are handled in stretches of about this many characters.
STRETCH = 1 << 20
_CUT = regex.compile(r"(?<=\S) (?=\S)")

_cache: dict = {}


def _lengths(path: str, pieces: list) -> list:
    return encoder(path).lengths(pieces)


def _stretches(text: str):
    start = 0
    while len(text) - start > STRETCH:
        cut = _CUT.search(text, start + STRETCH)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def count_tokens(text: str, frequent: dict, path: str) -> int:
    """Tokens of one text. ``frequent`` maps pieces, without their leading space, to their lengths."""
    return sum(_count(stretch, frequent, path) for stretch in _stretches(text))


def _count(text: str, frequent: dict, path: str) -> int:
    first, *pieces = text.split(" ")
    if not first and pieces:  # a stretch after a cut begins with its space
        first = " " + pieces.pop(0)
    total = _lengths(path, [first])[0] if first else 0
    if not pieces:
        return total
    found = list(map(frequent.get, pieces))
    if None in found:
        missed = [p for p, n in zip(pieces, found) if n is None]
        new = [p for p in set(missed) if p not in _cache]
        # White space beside a space can join with it: such texts are cut by the pattern instead.
        if any(not p or p[0].isspace() or p[-1].isspace() for p in new) or first[-1:].isspace():
            cuts = [0, *(m.start() for m in _CUT.finditer(text)), len(text)]
            return sum(_lengths(path, [text[a:b] for a, b in zip(cuts, cuts[1:])]))
        if len(_cache) + len(new) > CACHE_PIECES:
            _cache.clear()
            new = list(set(missed))
        lengths = dict(zip(new, _lengths(path, [" " + p for p in new])))
        total += sum(lengths[p] if p in lengths else _cache[p] for p in missed)
        _cache.update((p, n) for p, n in lengths.items() if len(p) <= LONGEST_KEPT)
    elif first[-1:].isspace():
        return sum(_lengths(path, [text]))
    return total + sum(n for n in found if n is not None)


def frequent_pieces(docs: DataFrame, text: str, path: str, sample_rows: int, size: int) -> dict:
    """Lengths of the most frequent pieces in a sample of about ``sample_rows`` documents.

    Each task sends at most ``size`` pieces. The table only saves work: counts don't depend on it.
    """
    def pieces(batches):
        seen = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                for stretch in _stretches(value or ""):
                    seen.update(p for p in stretch.split(" ")[1:]
                                if p and len(p) <= LONGEST_KEPT and not (p[0].isspace() or p[-1].isspace()))
                if len(seen) > 4 * size:
                    seen = Counter(dict(seen.most_common(size)))
        top = heapq.nlargest(size, ((n, p) for p, n in seen.items() if n > 1))
        yield pa.RecordBatch.from_pydict({"piece": pa.array([p for _, p in top], pa.string()),
                                          "n": pa.array([n for n, _ in top], pa.int64())})

    counts = Counter()
    sampled = hash_sample(docs, text, sample_rows).select(text)
    for row in sampled.mapInArrow(pieces, "piece string, n long").toLocalIterator():
        counts[row.piece] += row.n
    top = [p for p, _ in counts.most_common(size)]
    return dict(zip(top, _lengths(path, [" " + p for p in top]))) if top else {}


def token_counts(docs: DataFrame, tokenizer_path: str, id: str = "doc_id", text: str = "text",
                 sample_rows: int = 2000, table_size: int = 50_000) -> DataFrame:
    """(id, n_bytes, n_tokens) of every row; a null text counts as empty.

    Special strings inside a text are handled as the tokenizer does by default; begin and end
    tokens are not added. Repeated rows and null ids stay; other columns are ignored.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(frequent_pieces(docs, text, tokenizer_path, sample_rows, table_size))

    def count(batches):
        for batch in batches:
            n = [count_tokens(t, table.value, tokenizer_path) if t else 0 for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id)
