"""Uniformly shuffled shards by a two-pass external shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from reelstream.llm.texts import struct_of
from reelstream.session import fresh_path


def shuffled_shards(docs: DataFrame, n_shards: int, id: str = "doc_id", text: str = "text", seed: int = 1,
                    bucket_bytes: int = 32 << 20, path: str | None = None) -> str:
    """Writes all rows, in random order, as ``n_shards`` Parquet shards, and returns their folder.

    The first pass scatters rows by a seeded hash of id and text into buckets of about
    ``bucket_bytes`` of text. The second shuffles each bucket in memory (Fisher-Yates, seeded by
    bucket) and writes it. The buckets, one after another, are one random order of all rows, which is
    cut into shards whose row counts differ by one at most. Files lie in ``shard=N`` folders; ``slot``
    is the row's place in its shard, without gaps. A run with the same rows and seed gives the same
    shards. Null ids and texts are ordinary values, a text of any length stays in one row, repeated rows
    are all kept, and an empty table gives a folder without files. Input columns arrive inside the struct
    ``document``, so any names are safe.
    """
    spark = docs.sparkSession
    path = path or fresh_path(spark, "shards")
    size = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    n_buckets = max(n_shards, -(-size // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), id, text), F.lit(n_buckets)).cast("int")
    counts = np.zeros(n_buckets, np.int64)
    for b, n in docs.groupBy(bucket).count().toLocalIterator():
        counts[b] = n
    first = np.concatenate([[0], np.cumsum(counts)])
    # The first place of each shard in the whole order.
    starts = np.array([s * int(first[-1]) // n_shards for s in range(n_shards)], np.int64)

    def shuffle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending")])  # the exchange delivers rows in any order
        b = table["bucket"][0].as_py()
        places = first[b] + np.arange(len(table))
        order = np.arange(len(table))
        np.random.default_rng([seed, b]).shuffle(order)
        shard = np.searchsorted(starts, places, side="right") - 1
        return pa.table({"document": table["document"].take(pa.array(order)), "shard": pa.array(shard, pa.int32()),
                         "slot": pa.array(places - starts[shard], pa.int64())})

    rows = docs.select(struct_of(docs, docs.columns).alias("document"), bucket.alias("bucket"),
                       F.xxhash64(F.lit(~seed), *[docs[f"`{c}`"] for c in docs.columns]).alias("order"))
    # As many tasks as buckets, so that a task's share doesn't grow with the table.
    rows.repartition(n_buckets, "bucket").groupBy("bucket").applyInArrow(shuffle, _shard_schema(docs)).write.partitionBy(
        "shard").parquet(path)
    return path


def _shard_schema(docs: DataFrame):
    return docs.select(struct_of(docs, docs.columns).alias("document")).schema.add("shard", IntegerType()).add("slot", LongType())


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """The shards of ``docs`` that ``shuffled_shards`` wrote; without rows if the table had none."""
    return docs.sparkSession.read.schema(_shard_schema(docs)).parquet(path)
