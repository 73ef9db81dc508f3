"""Packs documents into fixed-length token sequences along cutting-stock patterns."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstream.llm.bpe import encoder
from reelstream.llm.cutting_stock import packing_plan
from reelstream.llm.texts import blocks, kept, struct_of

# A worker's cache of chunks and their ids is emptied at this many; longer chunks are never kept.
CACHE_CHUNKS = 500_000
LONGEST_KEPT = 64
_cache: dict = {}
_WHITE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def token_ids(text: bytes, path: str) -> bytes:
    """Ids of a UTF-8 text as little-endian 32-bit numbers, under a tokenizer that drops white space.

    No token spans white space, so the ids of the chunks between it make up those of the text.
    """
    out = []
    for block in blocks(text.translate(_WHITE)):
        chunks = block.split()
        ids = list(map(_cache.get, chunks))
        if None in ids:
            new = list({c for c, i in zip(chunks, ids) if i is None})
            if len(_cache) + len(new) > CACHE_CHUNKS:
                _cache.clear()
            found = dict(zip(new, encoder(path).ids([c.decode("utf-8", "replace") for c in new])))
            ids = [found[c] if i is None else i for c, i in zip(chunks, ids)]
            _cache.update((c, i) for c, i in found.items() if len(c) <= LONGEST_KEPT)
        out += ids
    return b"".join(out)


def length_classes(capacity: int) -> np.ndarray:
    """Rising lengths up to ``capacity`` that pieces are rounded up to: 1 % apart, exact for short ones."""
    out = [1]
    while out[-1] < capacity:
        out.append(min(capacity, max(out[-1] + 1, out[-1] * 101 // 100)))
    return np.unique([*out, capacity // 2])


def _placed(pieces: DataFrame, classes: np.ndarray, capacity: int) -> DataFrame:
    """Adds sequence_id to pieces that know their length class and their rank in it within their task."""
    demand = np.zeros(len(classes), np.int64)
    counts = pieces.groupBy("length_class", "task").agg(F.count("*").alias("n"))
    for c, n in counts.groupBy("length_class").agg(F.sum("n")).collect():
        demand[c] = n
    held = np.flatnonzero(demand)
    # Each pattern takes the next pieces of its lengths: (class, first rank, per sequence, first sequence).
    takes, taken, sequence = [], np.zeros(len(classes), np.int64), 0
    for column, times in packing_plan(classes[held], demand[held], capacity):
        for c, per in zip(held, column):
            if per:
                takes.append((int(c), int(taken[c]), int(per), sequence))
                taken[c] += per * times
        sequence += times
    takes = np.array(sorted(takes), np.int64).reshape(-1, 4)

    def place(batches):
        starts = (takes[:, 0] << 44) + takes[:, 1]
        for batch in batches:
            c, rank = batch.column("length_class").to_numpy(), batch.column("rank").to_numpy()
            take = takes[np.searchsorted(starts, (c.astype(np.int64) << 44) + rank, side="right") - 1]
            yield batch.append_column("sequence_id", pa.array(take[:, 3] + (rank - take[:, 1]) // take[:, 2]))

    before = Window.partitionBy("length_class").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length_class", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(offsets, ["length_class", "task"]).withColumn("rank", F.col("rank") + F.col("earlier")).drop("earlier", "task")
    return ranked.mapInArrow(place, ranked.withColumn("sequence_id", F.lit(0).cast("long")).schema)


def pack(docs: DataFrame, tokenizer_path: str, carry=("doc_id",), text: str = "text", capacity: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``capacity`` tokens with little padding.

    A document is its ids and ``end_id``. It is cut into whole sequences, then a half one if it still
    fills that, and a rest. A linear program over the histogram of piece lengths says which lengths
    share a sequence; the documents of each length are then taken in rank order.

    Returns one row per piece: ``document`` (a struct of the carried columns), start (its document's
    ids before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id, and offset (the ids before it in its sequence). A null or empty text has
    only ``end_id``. Repeated rows are packed as often as they occur.
    """
    classes = length_classes(capacity)
    end = np.array([end_id], "<u4").tobytes()
    half = capacity // 2

    def cut(batches):
        task, ranks = TaskContext.get().partitionId(), np.zeros(len(classes), np.int64)
        for batch in batches:
            row, pieces = [], []
            for i, value in enumerate(batch.column("text").to_pylist()):
                ids = token_ids(value or b"", tokenizer_path) + end
                n = len(ids) // 4
                whole = n - n % capacity
                marks = [*range(0, whole + 1, capacity), *([whole + half] if n - whole > half else []), n]
                for start, stop in zip(marks, marks[1:]):
                    if stop > start:
                        row.append(i)
                        pieces.append((start, stop - start, zlib.crc32(ids[4 * start:4 * stop]), n))
            start, length, crc, n = np.array(pieces, np.int64).reshape(-1, 4).T
            length_class = np.searchsorted(classes, length)
            rank = np.empty(len(length), np.int64)
            for c in np.unique(length_class):
                same = np.flatnonzero(length_class == c)
                rank[same] = ranks[c] + np.arange(len(same))
                ranks[c] += len(same)
            yield pa.RecordBatch.from_pydict({
                "document": batch.column("document").take(pa.array(row, pa.int64())), "start": start, "length": length,
                "ids_crc32": crc, "doc_tokens": n, "length_class": length_class.astype(np.int32),
                "task": np.full(len(length), task, np.int32), "rank": rank})

    rows = docs.select(struct_of(docs, carry).alias("document"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    pieces = kept(rows.mapInArrow(cut, f"document {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                       "length_class int, task int, rank long"), "pieces")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length_class"), "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return _placed(pieces, classes, capacity).select(
        "document", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
