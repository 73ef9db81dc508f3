"""The serving-table refresh: each micro-batch of updates replaces the serving table.

Catalog and baseline are read once when the job starts and kept persisted. For every
micro-batch of decoded updates the job resolves the updates against the baseline, joins
them to the catalog and overwrites the serving table; a batch with no decoded update
writes nothing, so the previous table stays. The stream is checkpointed, so a restart
resumes after the last committed batch instead of replaying the topic.
"""

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelstream.operators.updates import decode_updates, resolve_updates, serving_snapshot, typed_baseline
from reelstream.sources.tables import spread

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


class SnapshotWriter:
    """The ``foreachBatch`` function of the refresh, with the row count of every write."""

    def __init__(self, catalog, baseline, sink: str, fmt: str = "parquet",
                 options=None, per_batch_versions: bool = False):
        """``catalog`` and ``baseline`` are DataFrames, read once and kept persisted, or
        functions returning DataFrames, called again for every micro-batch so that files
        landed after the start are seen."""
        self._loaders = (catalog, baseline) if callable(catalog) and callable(baseline) else None
        if self._loaders is None:
            self.catalog = catalog.persist(StorageLevel.MEMORY_AND_DISK)
            self.baseline = typed_baseline(baseline).persist(StorageLevel.MEMORY_AND_DISK)
        self.sink = sink
        self.fmt = fmt
        self.options = options or {}
        self.per_batch_versions = per_batch_versions
        self.row_counts = {}
        self.update_counts = {}
        self._baseline_rows = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Only the key and the two values reach the serving table.
        updates = decode_updates(spread(batch), keep=()).select("tconst", "averageRating", "numVotes").persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            # One parallel pass decodes and caches the whole batch; its count doubles as
            # the emptiness test and the logged batch size.
            self.update_counts[batch_id] = updates.count()
            if self.update_counts[batch_id] == 0:
                return
            if self._loaders is not None:
                catalog, baseline = self._loaders[0](), typed_baseline(self._loaders[1]())
                prefilter = True
            else:
                catalog, baseline = self.catalog, self.baseline
                if self._baseline_rows is None:
                    self._baseline_rows = baseline.count()
                # Cutting the baseline down to the batch's keys pays off for small batches.
                prefilter = self.update_counts[batch_id] * 4 < self._baseline_rows
            resolved = resolve_updates(updates, baseline, keep=(), prefilter=prefilter)
            snapshot = serving_snapshot(catalog, resolved)
            obs = Observation(f"snapshot_{batch_id}_{uuid.uuid4().hex}")
            snapshot = snapshot.observe(obs, F.count(F.lit(1)).alias("rows"))
            target = f"{self.sink}/batch_id={batch_id}" if self.per_batch_versions else self.sink
            snapshot.write.mode("overwrite").format(self.fmt).options(**self.options).save(target)
            self.row_counts[batch_id] = obs.get["rows"]
        finally:
            updates.unpersist()

    def close(self) -> None:
        if self._loaders is None:
            self.catalog.unpersist()
            self.baseline.unpersist()


def start_refresh(messages_stream: DataFrame, writer: SnapshotWriter, checkpoint: str, trigger=None):
    """Start the refresh query over a stream of topic messages (decoded per micro-batch)."""
    return (
        messages_stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
