"""Rating updates: decode messages, type the baseline, resolve and build the serving table.

The serving table is a snapshot of one micro-batch: every catalog row, once per resolved
update of its title, or once with NULL ratings. The baseline only fills gaps in an
update, per column; a title with a baseline but no update in the batch gets NULL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.messages import decoded_records
from reelstream.functions.parse import parse_rating, parse_votes
from reelstream.schemas import RATING_COLUMNS, SERVING_COLUMNS

MESSAGE_ID = ["topic", "partition", "offset"]


def decode_updates(messages: DataFrame, keep=("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """One typed row per record of each envelope; works on batch and streaming frames.

    ``position`` counts records from 0 inside a message. Values that are not JSON
    objects, bare records and empty or missing ``records`` give no rows; a null record
    gives a row of NULLs. Ratings and votes are parsed leniently (bad text is NULL).
    """
    exploded = messages.select(
        *keep, F.posexplode(decoded_records(RATING_COLUMNS)).alias("position", "r")
    )
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("r.tconst").alias("tconst"),
        parse_rating(F.col("r.averageRating")).alias("averageRating"),
        parse_votes(F.col("r.numVotes")).alias("numVotes"),
        F.col("r.source_file").alias("source_file"),
    )


def typed_baseline(ratings: DataFrame) -> DataFrame:
    """Baseline rows with rating and votes parsed by the same rules as updates."""
    return ratings.select(
        "tconst",
        parse_rating("averageRating").alias("averageRating"),
        parse_votes("numVotes").alias("numVotes"),
        "source_file",
    )


def resolve_updates(updates: DataFrame, baseline: DataFrame, keep=("partition", "offset", "position"),
                    prefilter: bool = True) -> DataFrame:
    """Each update joined to every typed baseline row of its title, filling gaps per column.

    ``u`` updates and ``b`` baseline rows of one key give ``u * max(b, 1)`` rows. With
    ``prefilter`` the baseline is first cut down to the keys of the batch (a semi join),
    so a small micro-batch never drags the whole baseline through the shuffle; a job over
    the whole backlog turns it off, since every key is present anyway.
    """
    base = baseline.select(
        "tconst", F.col("averageRating").alias("_b_rating"), F.col("numVotes").alias("_b_votes"))
    if prefilter:
        base = base.join(updates.select("tconst").where(F.col("tconst").isNotNull()).distinct(), "tconst", "left_semi")
    joined = updates.join(base, "tconst", "left")
    return joined.select(
        *keep,
        "tconst",
        F.coalesce(F.col("averageRating"), F.col("_b_rating")).alias("averageRating"),
        F.coalesce(F.col("numVotes"), F.col("_b_votes")).alias("numVotes"),
    )


def serving_snapshot(catalog: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every catalog row with each resolved update of its title, or NULL ratings if none.

    Written as an inner join plus an anti join instead of one left join: the update side
    is the skewed one (a hot title), and adaptive execution can split skewed partitions
    on both sides of an inner join but not on the preserved side of an outer one.
    """
    res = resolved.select("tconst", "averageRating", "numVotes")
    matched = catalog.join(res, "tconst", "inner")
    unmatched = catalog.join(res.select("tconst").distinct(), "tconst", "left_anti").select(
        *catalog.columns,
        F.lit(None).cast("double").alias("averageRating"),
        F.lit(None).cast("int").alias("numVotes"),
    )
    return matched.select(*SERVING_COLUMNS).unionByName(unmatched.select(*SERVING_COLUMNS))


def snapshot_row_count(catalog: DataFrame, baseline: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows the serving table would hold for one batch, computed from per-key counts.

    A catalog row of key k gives ``max(1, u_k * max(1, b_k))`` rows; the fan-out is never
    materialised.
    """
    b = baseline.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(F.count(F.lit(1)).alias("b"))
    u = updates.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(F.count(F.lit(1)).alias("u"))
    w = u.join(b, "tconst", "left").select("tconst", (F.col("u") * F.greatest(F.lit(1), F.coalesce("b", F.lit(0)))).alias("w"))
    per_row = catalog.select("tconst").join(w, "tconst", "left").select(
        F.greatest(F.lit(1), F.coalesce(F.col("w"), F.lit(0))).alias("rows")
    )
    return per_row.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n"))


def preview(snapshot: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` serving rows in a fixed order (all columns ascending, NULLs first)."""
    return snapshot.orderBy(*[F.col(c).asc_nulls_first() for c in SERVING_COLUMNS]).limit(n)
