"""Message topics that jobs publish to and stream from.

A topic is read as a DataFrame of ``MESSAGE_SCHEMA`` rows and takes one keyless message per row.
``KafkaTopic`` is a topic of a Kafka cluster; ``FileTopic`` keeps the same messages as Parquet files in
a folder that one job appends to and others stream.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.schemas import MESSAGE_SCHEMA
from reelstream.sources.tables import path_status


def kafka_source_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                         max_offsets_per_trigger=None, min_partitions=None) -> dict:
    """Options of ``readStream.format("kafka")`` that subscribe to one topic.

    ``min_partitions`` splits topic partitions into more Spark tasks, so decoding a topic
    with few partitions still uses the whole cluster.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_sink_options(bootstrap_servers: str, topic: str, compression: str = "gzip",
                       linger_ms: int = 100) -> dict:
    """Options of ``write.format("kafka")``: keyless messages, compressed, with linger."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.compression.type": compression,
        "kafka.linger.ms": str(linger_ms),
    }


def as_messages(values: DataFrame, value_col: str = "value") -> DataFrame:
    """The frame a Kafka sink receives: a keyless ``value`` column of UTF-8 bytes."""
    return values.select(F.col(value_col).cast("binary").alias("value"))


@dataclass
class KafkaTopic:
    """A topic of a Kafka cluster (needs the Kafka connector on the classpath)."""

    bootstrap_servers: str
    name: str
    source_options: dict = field(default_factory=dict)
    sink_options: dict = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        options = kafka_source_options(self.bootstrap_servers, self.name, **self.source_options)
        return spark.readStream.format("kafka").options(**options).load()

    def publish(self, values: DataFrame, value_col: str = "value") -> None:
        options = kafka_sink_options(self.bootstrap_servers, self.name, **self.sink_options)
        as_messages(values, value_col).write.format("kafka").options(**options).save()


@dataclass
class FileTopic:
    """A topic kept as Parquet files in ``folder``."""

    folder: str
    name: str

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder)

    def publish(self, values: DataFrame, value_col: str = "value") -> None:
        """Appends one message per row. Each task fills a partition of its own; offsets rise within it."""
        spark = values.sparkSession
        end = self.read(spark).agg(F.max("offset")).first()[0] if path_status(spark, self.folder)[0] else None
        place = F.monotonically_increasing_id()
        as_messages(values, value_col).select(
            F.lit(None).cast("binary").alias("key"), "value", F.lit(self.name).alias("topic"),
            F.shiftright(place, 33).cast("int").alias("partition"),
            (place.bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(0 if end is None else end + 1)).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.mode("append").parquet(self.folder)
