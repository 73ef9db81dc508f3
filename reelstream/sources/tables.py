"""Named Parquet tables in one folder, read in batch or as a stream."""

import os

from pyspark.sql import DataFrame, SparkSession

from reelstream.schemas import MESSAGE_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def path_status(spark: SparkSession, path: str):
    """(exists, is_directory) of a path on the session's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False, False
    return True, fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, name: str, schema=MESSAGE_SCHEMA,
                      max_files_per_trigger=None) -> DataFrame:
    """The same table as a file stream: files appear as micro-batches, checkpointed by offset.

    A table stored as a folder of part files is streamed directly; a single-file table is
    streamed from its parent folder with a file-name filter, since a file stream source
    lists a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    _, is_dir = path_status(spark, table_path(folder, name))
    if is_dir:
        return reader.parquet(table_path(folder, name))
    # One file splits into few tasks (one per row group); spread its rows so decoding
    # uses every slot.
    stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return stream.repartition(spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch frame over all task slots when its source delivered fewer partitions.

    JSON decoding of message values is the costly step; a topic with few partitions (or
    one large file with few row groups) would otherwise decode on a handful of tasks.
    Sources that are already split widely are left alone, so no shuffle is added.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_messages(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A topic table in batch, spread over all task slots for decoding."""
    return spread(read_table(spark, folder, name))
