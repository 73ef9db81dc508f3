"""What was known about a title at any time: validity spans and values in force."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstream.operators.ordering import carried_forward

_START = -(1 << 62)


def rating_history(rated: DataFrame, updates: DataFrame, max_rows: int = 1 << 20) -> DataFrame:
    """Every title's rating and votes with the span of time in which they held.

    ``rated`` gives the baseline values (tconst, rating, votes), which hold from the start; ``updates``
    are decoded updates, whose NULL values change nothing. Updates are first reduced to one row per title and time,
    so the work for a hot title is spread over bounded pieces of its timeline.
    """
    def last(value):
        return F.max(F.when(F.col(value).isNotNull(), F.struct("partition", "offset", "position", F.col(value).alias("v"))))["v"]

    changes = updates.where(F.col("tconst").isNotNull()).groupBy("tconst", "timestamp").agg(
        F.round(last("averageRating"), 6).alias("averageRating"), last("numVotes").alias("numVotes"))
    start = rated.where(F.col("tconst").isNotNull()).select(
        "tconst", F.lit(None).cast("timestamp").alias("timestamp"), F.round("rating", 6).alias("averageRating"), F.col("votes").cast("int").alias("numVotes"))
    # Microseconds; the baseline comes before all of them.
    events = changes.unionByName(start).withColumn("at", F.coalesce(F.unix_micros("timestamp"), F.lit(_START)))
    values = ["averageRating", "numVotes"]
    states = carried_forward(events, "tconst", ["at"], values, F.floor(F.col("at") / 1_000_000), max_rows)
    new = ~F.col("averageRating_now").eqNullSafe(F.col("averageRating_before")) | ~F.col("numVotes_now").eqNullSafe(F.col("numVotes_before"))
    spans = states.where(new)
    # A span ends where the next one starts, in its own piece of the timeline or in the next piece that has one.
    firsts = spans.groupBy("tconst", "_chunk").agg(F.min_by("timestamp", "at").alias("first"))
    following = firsts.select("tconst", "_chunk", F.lead("first").over(Window.partitionBy("tconst").orderBy("_chunk")).alias("following"))
    within = Window.partitionBy("tconst", "_chunk").orderBy("at")
    return spans.join(following, ["tconst", "_chunk"]).select(
        "tconst", F.col("timestamp").alias("valid_from"), F.coalesce(F.lead("timestamp").over(within), "following").alias("valid_to"),
        F.col("averageRating_now").alias("averageRating"), F.col("numVotes_now").alias("numVotes"))


def point_in_time(updates: DataFrame, deliveries: DataFrame, max_rows: int = 1 << 20) -> DataFrame:
    """Each update with gaps filled from the delivery of its title that was in force when it was sent.

    An as-of join: both sides are merged in order of time, and each update takes the last delivery before it. Both
    have typed values and the columns timestamp, partition, offset and position.
    """
    columns = ["topic", "partition", "offset", "position", "tconst", "timestamp", "averageRating", "numVotes"]
    known = deliveries.where(F.col("tconst").isNotNull() & (F.col("averageRating").isNotNull() | F.col("numVotes").isNotNull()))
    delivered = F.struct(F.col("timestamp").alias("at"), "averageRating", "numVotes")
    # At equal times deliveries come first, as they are in force already.
    merged = known.select(*columns, F.lit(0).alias("side"), delivered.alias("delivery")).unionByName(
        updates.where(F.col("tconst").isNotNull()).select(*columns, F.lit(1).alias("side"), F.lit(None).cast(
            "struct<at: timestamp, averageRating: double, numVotes: int>").alias("delivery")))
    order = ["timestamp", "side", "partition", "offset", "position"]
    found = carried_forward(merged, "tconst", order, ["delivery"], F.date_trunc("second", "timestamp"), max_rows).where("side = 1")
    unkeyed = updates.where(F.col("tconst").isNull()).select(*columns, F.lit(None).cast("timestamp").alias("delivered_at"))
    return found.select(
        *columns[:6], F.coalesce("averageRating", "delivery_now.averageRating").alias("averageRating"),
        F.coalesce("numVotes", "delivery_now.numVotes").alias("numVotes"), F.col("delivery_now.at").alias("delivered_at")).unionByName(unkeyed)
