"""Running streaming queries to a table, and replaying a topic table as ordered files."""

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.session import fresh_path
from reelstream.sources.tables import path_status, spread


def _start(stream: DataFrame, writer_fn, checkpoint: str, output_mode: str, trigger: dict):
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer_fn)
    return w.trigger(**trigger).start()


def run_until_drained(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def result_table(spark: SparkSession, stream: DataFrame, name: str, output_mode: str = "complete",
                 checkpoint: str = None, table: str = None, trigger=None) -> DataFrame:
    """Run a streaming aggregation until the input is drained; return its final table.

    Each micro-batch of a ``complete`` query carries the whole result, which replaces the
    table; the checkpoint holds the aggregation state, so a restart resumes it.
    """
    base = fresh_path(spark, name)
    table = table or os.path.join(base, "table")
    checkpoint = checkpoint or os.path.join(base, "checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    spark.createDataFrame([], stream.schema).write.mode("overwrite").parquet(table)
    run_until_drained(_start(stream, write, checkpoint, output_mode, trigger or {"availableNow": True}))
    return spark.read.parquet(table)


def batch_parts(spark: SparkSession, stream: DataFrame, name: str, batch_fn) -> DataFrame:
    """Run ``batch_fn`` on every micro-batch until the input is drained; return the rows of all batches.

    For totals with about as many groups as the input has rows: each batch's partial totals
    are written once, under its batch id, and added up by the reader. No group is held as
    streaming state, and a replayed batch rewrites its own part.
    """
    base = fresh_path(spark, name)
    table = os.path.join(base, "table")
    none = batch_fn(spark.createDataFrame([], stream.schema))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_fn(spread(batch)).write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    run_until_drained(_start(stream, write, os.path.join(base, "checkpoint"), "append", {"availableNow": True}))
    if not path_status(spark, table)[0]:
        return none
    return spark.read.schema(none.schema).parquet(table)


class VersionedTable:
    """A table kept as ``version=<batch id>`` folders; readers take the newest version.

    A micro-batch replayed after a failure rewrites its own version, so a batch is never
    applied twice; only versions with a success marker are read, so readers never see a
    half-written one.
    """

    def __init__(self, spark: SparkSession, path: str, initial: DataFrame):
        """``initial`` is the content before the first version; it is not written."""
        self.spark = spark
        self.path = path
        self.initial = initial

    def versions(self):
        """Committed versions, from a listing of the table folder (no job is run)."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        found = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            success = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if st.isDirectory() and name.startswith("version=") and fs.exists(success):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def current(self, before: int = 1 << 62) -> DataFrame:
        earlier = [v for v in self.versions() if v < before]
        if not earlier:
            return self.initial
        return self.spark.read.parquet(os.path.join(self.path, f"version={max(earlier)}"))

    def put(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path, f"version={version}"))


def merged_table(spark: SparkSession, stream: DataFrame, name: str, batch_fn, merge_fn, schema,
                 checkpoint: str = None, table: str = None) -> DataFrame:
    """Fold each micro-batch into a running table: ``merge_fn(old, batch_fn(batch))``.

    The batch is spread over all task slots before ``batch_fn`` runs, so decoding inside
    ``batch_fn`` is parallel even when the source delivers few partitions.
    """
    base = fresh_path(spark, name)
    table = VersionedTable(spark, table or os.path.join(base, "table"), spark.createDataFrame([], schema))
    checkpoint = checkpoint or os.path.join(base, "checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        table.put(merge_fn(table.current(batch_id), batch_fn(spread(batch))), batch_id)

    run_until_drained(_start(stream, write, checkpoint, "append", {"availableNow": True}))
    return table.current()


def replay_files(messages: DataFrame, folder: str, n_files: int, order_col: str = "timestamp") -> str:
    """Stage a topic table as ``n_files`` Parquet files cut by ``order_col`` ranges.

    A file stream with ``maxFilesPerTrigger=1`` then replays the topic in several
    micro-batches, the way a live topic would arrive. Files cover equal spans of
    ``order_col``; two numbers (its least and greatest value) come back to the driver. A file stream takes files in order
    of modification time, and files written by one job can share a time stamp, so the
    staged files get increasing times in the order of their ranges.

    Rows go into their file as they come, in small row groups: the task that writes a file
    never holds more than one of them, and a batch is read by many tasks.
    """
    # Equal spans of the order column give each row a fixed file, so replays repeat.
    us = F.unix_micros(F.col(order_col))
    lo, hi = messages.agg(F.min(us), F.max(us)).first()
    if lo is None:
        lo, hi = 0, 0
    span = F.floor((us - F.lit(lo)) * n_files / F.lit(hi - lo + 1))
    messages.withColumn("_file", F.least(F.lit(n_files - 1), F.coalesce(span, F.lit(0)))).repartitionByRange(
        n_files, "_file").drop("_file").write.mode("overwrite").option("parquet.block.size", 16 << 20).parquet(folder)
    spark = messages.sparkSession
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((st.getPath().toString() for st in fs.listStatus(root)
                    if st.getPath().getName().startswith("part-")))
    base = int(time.time() * 1000) - 1000 * len(parts)
    for i, path in enumerate(parts):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(path), base + 1000 * i, -1)
    return folder


def run_with_stops(start_fn, stops, interval: str = "1 second", poll_seconds: float = 0.1,
                   timeout_seconds: float = 600.0) -> int:
    """Run a query, stopping it after each count of batches in ``stops`` and restarting it
    on the same checkpoint, then drain the rest. Returns the number of runs.

    Between stops the query runs on a processing-time trigger and is stopped while idle
    between two triggers, after its last batch has committed. A stop that lands inside a
    batch would be safe as well (the batch is replayed under the same id and the writers
    rewrite that id's output), but needlessly redoes the work.
    """
    runs = 0
    for stop_after in stops:
        q = start_fn({"processingTime": interval})
        runs += 1
        deadline = time.time() + timeout_seconds
        while time.time() < deadline:
            if q.exception() is not None:
                raise q.exception()
            done = [p for p in q.recentProgress if p.get("numInputRows", 0) > 0]
            drained = q.lastProgress is not None and not q.status.get("isDataAvailable", True)
            if (len(done) >= stop_after or drained) and not q.status.get("isTriggerActive", True):
                break
            time.sleep(poll_seconds)
        else:
            q.stop()
            raise TimeoutError(f"the query did not reach {stop_after} batches within {timeout_seconds:.0f} s")
        q.stop()
    q = start_fn({"availableNow": True})
    runs += 1
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return runs
