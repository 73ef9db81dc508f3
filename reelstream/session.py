"""Where jobs keep checkpoints and intermediate tables."""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Folders chosen for local sessions that run without the setting, by application id.
_LOCAL_FALLBACK = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own for the life of
    the application; a cluster session without it is an error, since a machine-local
    folder would not be shared. The RDD checkpoint folder is set to match if unset.
    """
    sc = spark.sparkContext
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CHECKPOINT_KEY} must name a shared folder on a cluster")
        path = _LOCAL_FALLBACK.get(sc.applicationId)
        if path is None:
            path = tempfile.mkdtemp(prefix="reelstream-")
            _LOCAL_FALLBACK[sc.applicationId] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), "reelstream", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared folder and read back: computed once, whatever reads it later."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
