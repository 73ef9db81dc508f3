"""Tables as a feed of changes: what each version adds to or removes from the one before."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_changes(versions: DataFrame, columns, version: str = "batch_id") -> DataFrame:
    """One row per version and distinct row whose number of copies differs from the version before.

    ``change`` is the number of copies added, or removed if negative; the first version is compared with an empty
    table, and NULLs are equal. Each row counts for its own version and against the next, so one grouping compares all.
    """
    ids = versions.select(version).distinct()
    following = ids.select(version, F.lead(version).over(Window.orderBy(version)).alias("_next"))
    # One short row per version: a join by shuffle would put each version whole into one task.
    counted = versions.join(F.broadcast(following), version).select(*columns, F.explode(F.array(
        F.struct(F.col(version).cast("long").alias("v"), F.lit(1).alias("n")),
        F.struct(F.col("_next").cast("long").alias("v"), F.lit(-1).alias("n")))).alias("c"))
    return counted.where("c.v is not null").groupBy(F.col("c.v").alias(version), *columns).agg(
        F.sum("c.n").alias("change")).where("change != 0")


def with_changes(table: DataFrame, changes: DataFrame, columns) -> DataFrame:
    """The table after one version's changes: rows are added or removed as often as ``change`` says."""
    counts = table.select(*columns, F.lit(1).cast("long").alias("change")).unionByName(changes.select(*columns, "change"))
    left = counts.groupBy(*columns).agg(F.sum("change").alias("n")).where("n > 0")
    return left.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(*columns)
