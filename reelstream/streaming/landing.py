"""Landing the bulk topic: every envelope, unchanged, under a folder named by its route.

Each micro-batch is written with ``partitionOverwriteMode=dynamic`` into
``route=<r>/batch_id=<id>`` folders, plus an index of message keys per batch. A batch
replayed after a failure rewrites exactly its own folders, so together with the
stream checkpoint every message lands once. Write errors fail the query rather than
dropping messages.

Every message is one line. A value that holds a line break is written as ``hex:`` and its bytes in
hexadecimal, so that it stays one line and reads back unchanged.
"""

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.functions.messages import decoded_records
from reelstream.operators.messages import MESSAGE_KEY, with_route
from reelstream.sources.tables import path_status

_HEX = "hex:"


def landed_line(value: Column) -> Column:
    """A message value as one line of text."""
    text = value.cast("string")
    breaks = F.contains(text, F.lit("\n")) | F.contains(text, F.lit("\r")) | text.startswith(_HEX)
    return F.when(breaks, F.concat(F.lit(_HEX), F.hex(value.cast("binary")))).otherwise(text)


def landed_value(line: Column) -> Column:
    """The message value behind a landed line, as bytes."""
    return F.when(line.startswith(_HEX), F.unhex(F.substring(line, len(_HEX) + 1, 1 << 30))).otherwise(line.cast("binary"))


class LandingWriter:
    def __init__(self, root: str):
        self.lines = os.path.join(root, "lines")
        self.index = os.path.join(root, "index")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        routed = with_route(batch).withColumn("batch_id", F.lit(batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            routed.select(landed_line(F.col("value")).alias("value"), "route", "batch_id").write.mode(
                "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("route", "batch_id").text(
                self.lines)
            routed.select(*MESSAGE_KEY, "route", "n_records", "batch_id").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.index)
        finally:
            routed.unpersist()


def start_landing(messages_stream: DataFrame, root: str, checkpoint: str, trigger=None):
    return (
        messages_stream.writeStream.foreachBatch(LandingWriter(root))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def landed_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed message: key, route and record count."""
    return spark.read.parquet(os.path.join(root, "index")).select(*MESSAGE_KEY, "route", "n_records")


def landed_messages(spark: SparkSession, root: str) -> DataFrame:
    """The landed messages: their bytes and route. Without rows if nothing has landed."""
    folder = os.path.join(root, "lines")
    if not path_status(spark, folder)[0]:
        return spark.createDataFrame([], "value binary, route string")
    lines = spark.read.schema("value string, route string, batch_id long").option("lineSep", "\n").text(folder)
    return lines.select(landed_value(F.col("value")).alias("value"), "route")


def read_landed_records(spark: SparkSession, root: str, route: str, fields) -> DataFrame:
    """Records of the envelopes landed under one route, as text columns with a fixed schema.

    A landing zone holds either what ``start_landing`` writes or one plain file of JSON lines for each
    route, named like it. The route is a partition column of the former, so only that route's folders
    are listed and read. A malformed line gives no rows, and neither does a route that has nothing.
    """
    plain = os.path.join(root, route)
    if path_status(spark, plain)[0]:
        messages = spark.read.option("lineSep", "\n").text(plain).select(F.col("value").cast("binary").alias("value"))
    else:
        messages = landed_messages(spark, root).where(F.col("route") == route)
    return messages.select(F.explode(decoded_records(fields)).alias("r")).select(*[F.col(f"r.{f}").alias(f) for f in fields])
