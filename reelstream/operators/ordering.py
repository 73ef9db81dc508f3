"""Order-dependent values inside groups that may be far too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_bounded_chunks(df: DataFrame, key: str, unit: "F.Column", max_rows: int) -> DataFrame:
    """Adds ``_chunk``: consecutive runs of ``unit`` values per key holding about
    ``max_rows`` rows each.

    Rows are counted per (key, unit) first; a running count over that small table sets
    the chunk of each unit, so a key with any number of rows is cut into pieces of
    bounded size, in order. ``unit`` must be non-decreasing in the group's order.
    """
    with_unit = df.withColumn("_unit", unit)
    counts = with_unit.groupBy(key, "_unit").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy("_unit")
    chunks = counts.select(key, "_unit", F.floor((F.sum("_n").over(w) - F.col("_n")) / max_rows).alias("_chunk"))
    return with_unit.join(chunks, [key, "_unit"]).drop("_unit")


def previous_in_order(df: DataFrame, key: str, order, value: str, unit: "F.Column",
                      max_rows: int = 1 << 20) -> DataFrame:
    """Adds ``prev``: ``value`` of the row just before in ``order`` within ``key``.

    Groups are cut into count-bounded chunks (see ``count_bounded_chunks``); ``lag``
    inside a chunk covers all but each chunk's first row, which takes the last value of
    the key's previous chunk from a small per-chunk table. No task holds more than about
    ``max_rows`` rows of one key, however hot the key is.
    """
    c = count_bounded_chunks(df, key, unit, max_rows)
    last = c.groupBy(key, "_chunk").agg(F.max(F.struct(*order, F.col(value).alias("_val"))).alias("_last"))
    last = last.select(key, "_chunk", F.lag("_last._val").over(Window.partitionBy(key).orderBy("_chunk")).alias(
        "_carry"))
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    inner = c.withColumn("_lag", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    return inner.join(last, [key, "_chunk"]).withColumn(
        "prev", F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_chunk", "_lag", "_first", "_carry")


def carried_forward(df: DataFrame, key: str, order, values, unit: "F.Column", max_rows: int = 1 << 20) -> DataFrame:
    """Adds ``<v>_now`` and ``<v>_before`` for each of ``values``: the last non-NULL value up to and
    including a row, and up to the row before it, in ``order`` within ``key``.

    Chunks are bounded like those of ``previous_in_order``; what holds at a chunk's start comes from a
    small table with one row per chunk. Keeps the chunk's number as ``_chunk``. ``key`` and ``unit`` must not be NULL.
    """
    c = count_bounded_chunks(df, key, unit, max_rows)
    lasts = c.groupBy(key, "_chunk").agg(*[
        F.max(F.when(F.col(v).isNotNull(), F.struct(*order, F.col(v).alias("_val")))).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = lasts.select(key, "_chunk", *[F.last(f"{v}._val", True).over(earlier).alias(f"_{v}") for v in values])
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = c.join(starts, [key, "_chunk"])
    return out.select(*df.columns, "_chunk", *[
        F.coalesce(F.last(v, True).over(span), F.col(f"_{v}")).alias(f"{v}_{name}")
        for v in values for name, span in (("now", upto), ("before", before))])
