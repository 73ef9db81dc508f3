"""Streaming aggregations over the update topic.

None of them uses a watermark: every message counts however late it arrives, so the
queries run in ``complete`` mode (or fold batches into a table) and are final once the
topic is drained. Totals per title and time are made per batch and added up afterwards,
as there are nearly as many of them as records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstream.functions.messages import decoded_records
from reelstream.operators.updates import decode_updates
from reelstream.schemas import RATING_COLUMNS


def _records(messages: DataFrame) -> DataFrame:
    return decode_updates(messages)


def messages_per_window(messages: DataFrame, duration: str = "1 minute") -> DataFrame:
    recs = decoded_records(RATING_COLUMNS)
    n = F.when(recs.isNull(), F.lit(0)).otherwise(F.size(recs))
    return messages.groupBy(F.window("timestamp", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum(n).cast("long").alias("n_records"))


def titles_per_window(messages: DataFrame, duration: str) -> DataFrame:
    """Record counts per (window, title); exact distinct titles follow by counting keys."""
    return _records(messages).groupBy(F.window("timestamp", duration).alias("w"), "tconst").agg(
        F.count(F.lit(1)).alias("n"))


def window_totals(per_title: DataFrame, duration: str, slide: str) -> DataFrame:
    """Records and distinct titles per sliding window, from counts per title and ``slide`` of time.

    ``duration`` is a multiple of ``slide``, so each count belongs whole to every window that
    covers it. A title is new to those of its windows that start after its count before, so
    neither the repeats per window nor those of several batches are grouped by title.
    """
    length, step = F.expr(f"INTERVAL '{duration}'"), F.expr(f"INTERVAL '{slide}'")
    before = F.lag("w.start").over(Window.partitionBy("tconst").orderBy("w.start"))
    starts = F.sequence(F.col("w.start") - length + step, F.col("w.start"), step)
    spans = per_title.withColumn("before", before).select("tconst", "n", "before", F.explode(starts).alias("start"))
    new = F.col("tconst").isNotNull() & (F.col("before").isNull() | (F.col("start") > F.col("before")))
    return spans.groupBy("start").agg(
        F.sum("n").cast("long").alias("n_records"), F.count(F.when(new, 1)).alias("n_titles")).select(
        F.struct("start", (F.col("start") + length).alias("end")).alias("w"), "n_records", "n_titles")


def approx_titles_per_window(messages: DataFrame, duration: str = "1 hour", rsd: float = 0.01) -> DataFrame:
    return _records(messages).groupBy(F.window("timestamp", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("tconst", rsd).cast("double").alias("n_titles_approx"))


def session_cells(messages: DataFrame, cell: str = "1 minute") -> DataFrame:
    """Per title and one-minute cell: record count and first and last time.

    Records of one cell lie less than a session gap apart, so they always share a
    session; the cell table is bounded by a title's time span, not by its record count,
    which keeps a hot title from landing all its records on one task.
    """
    return _records(messages).where(F.col("tconst").isNotNull()).groupBy(
        "tconst", F.window("timestamp", cell).alias("cell")).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))


def merge_cells(cells: DataFrame) -> DataFrame:
    """One row per title and cell, from the cells of any number of batches."""
    return cells.groupBy("tconst", "cell").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))


def sessions_from_cells(cells: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per title: a cell opens a new session when it starts ``gap`` or more after
    the previous cell's last record; sessions end ``gap`` after their last record."""
    w = Window.partitionBy("tconst").orderBy("first")
    gap_us = gap_minutes * 60 * 1000000
    prev_last = F.lag("last").over(w)
    starts = F.when(prev_last.isNull() | (F.unix_micros("first") - F.unix_micros(prev_last) >= gap_us), 1).otherwise(0)
    marked = cells.withColumn("_start", starts).withColumn(
        "_sid", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("tconst", "_sid").agg(
        F.min("first").alias("session_start"),
        (F.max("last") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")).alias("session_end"),
        F.sum("n").cast("long").alias("n_records"),
    ).drop("_sid")


def frequent_titles_sketch(messages: DataFrame, max_items: int = 10000) -> DataFrame:
    """One frequent-items sketch over all keyed records (bounded memory)."""
    return _records(messages).where(F.col("tconst").isNotNull()).agg(
        F.expr(f"approx_top_k_accumulate(tconst, {int(max_items)})").alias("sketch"),
        F.count(F.lit(1)).alias("n"))


def hourly_title_ratings(messages: DataFrame) -> DataFrame:
    """Per hour and title: record count and the sum and count of parsed ratings.

    A hot title collapses to one row per hour before anything is joined to the catalog.
    """
    return _records(messages).where(F.col("tconst").isNotNull()).groupBy(
        F.window("timestamp", "1 hour").alias("w"), "tconst").agg(
        F.count(F.lit(1)).alias("n"), F.sum("averageRating").alias("rating_sum"),
        F.count("averageRating").alias("rating_n"))


def hourly_type_ratings(per_title_hour: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per hour and title type: records and mean rating, from the per-title hourly table.

    A record counts once for each distinct type its title has in the catalog.
    """
    types = catalog.where(F.col("tconst").isNotNull() & F.col("titleType").isNotNull()).select(
        "tconst", "titleType").distinct()
    return per_title_hour.join(types, "tconst").groupBy("w", "titleType").agg(
        F.sum("n").cast("long").alias("n_records"),
        (F.sum("rating_sum") / F.sum("rating_n")).alias("avg_rating"))


def title_counts_batch(records: DataFrame) -> DataFrame:
    """Per-title totals of one micro-batch. A message never spans batches, so message
    counts of different batches add up."""
    return records.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("topic", "partition", "offset").alias("n_messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"))


def merge_title_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("tconst").agg(
        F.sum("n_records").cast("long").alias("n_records"),
        F.sum("n_messages").cast("long").alias("n_messages"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"))


def _last(value: str):
    order = F.struct("timestamp", "partition", "offset", "position", F.col(value).alias("v"))
    return F.max(F.when(F.col(value).isNotNull(), order))


def latest_ratings_batch(records: DataFrame) -> DataFrame:
    """Per title in one batch: the last non-NULL rating and votes by (timestamp, partition,
    offset, position), the last arrival and the record count."""
    return records.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(
        _last("averageRating").alias("_r"), _last("numVotes").alias("_v"),
        F.max("timestamp").alias("last_update"), F.count(F.lit(1)).alias("n_updates"))


def merge_latest_ratings(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("tconst").agg(
        F.max("_r").alias("_r"), F.max("_v").alias("_v"),
        F.max("last_update").alias("last_update"), F.sum("n_updates").cast("long").alias("n_updates"))


def latest_ratings_view(table: DataFrame) -> DataFrame:
    return table.select("tconst", F.col("_r.v").alias("averageRating"), F.col("_v.v").alias("numVotes"),
                        "last_update", "n_updates")
