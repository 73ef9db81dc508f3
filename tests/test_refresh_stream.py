"""The refresh as a real stream over small, hand-built micro-batches.

Catalog, baseline and messages below are made up for the test.
"""

import datetime
import json
import os
import time

from reelstream.schemas import MESSAGE_SCHEMA
from reelstream.streaming.refresh import SnapshotWriter, start_refresh
from reelstream.streaming.runner import run_until_drained

CATALOG = [(f"tt0{i}", "movie", f"Title {i}", f"Title {i}", "0", "1999", "\\N", "90", "Drama,Comedy", "/x/b.tsv")
           for i in range(1, 6)] + [(None, "movie", "No key", "No key", "0", "\\N", "\\N", "\\N", None, "/x/b.tsv")]
BASELINE = [("tt01", "5.0", "100", "/x/r.tsv"), ("tt02", "6.0", "200", "/x/r.tsv"), ("tt03", "7.0", "300", "/x/r.tsv"),
            ("tt09", "9.0", "900", "/x/r.tsv")]


def _env(*records):
    return json.dumps({"batch_size": len(records), "records": [
        {"tconst": t, "averageRating": r, "numVotes": v, "source_file": "/live/r.tsv"} for t, r, v in records]})


BATCHES = [
    [_env(("tt01", "5.5", "110")), _env(("tt02", "\\N", "210")), _env(("tt04", "8.0", "abc")),
     _env(("tt04", "8.5", "40")), _env(("tt09", "9.5", "950")), '{"batch_size": 1, "records": [',
     _env(("tt0001", "1.0", "1"))],
    [json.dumps({"tconst": "tt01", "averageRating": "1.0", "numVotes": "1"})],
    [_env(("tt03", "7.5", "\\N"))],
]


def _write_batches(spark, folder):
    for i, values in enumerate(BATCHES):
        ts = datetime.datetime(2026, 12, 1, 0, i)
        rows = [(None, v.encode(), "realtime_data", 0, i * 100 + j, ts, 0) for j, v in enumerate(values)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
        time.sleep(1.1)


def test_snapshot_after_each_batch(spark, tmp_path):
    topic = str(tmp_path / "topic")
    _write_batches(spark, topic)
    catalog = spark.createDataFrame(CATALOG, "tconst string, titleType string, primaryTitle string, "
                                             "originalTitle string, isAdult string, startYear string, endYear string, "
                                             "runtimeMinutes string, genres string, source_file string")
    baseline = spark.createDataFrame(BASELINE, "tconst string, averageRating string, numVotes string, source_file string")
    writer = SnapshotWriter(catalog, baseline, str(tmp_path / "serving"), per_batch_versions=True)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(topic + "/*")
    q = start_refresh(stream, writer, str(tmp_path / "checkpoint"), trigger={"availableNow": True})
    run_until_drained(q)
    versions = spark.read.parquet(str(tmp_path / "serving"))
    got = {}
    for r in versions.collect():
        got.setdefault(r.batch_id, []).append((r.tconst, r.averageRating, r.numVotes))
    # Batch 1 holds only a bare record: it decodes to nothing, so no version is written for it.
    assert sorted(got) == [0, 2]
    assert sorted(got[0], key=str) == sorted([
        ("tt01", 5.5, 110), ("tt02", 6.0, 210), ("tt03", None, None), ("tt04", 8.0, None), ("tt04", 8.5, 40),
        ("tt05", None, None), (None, None, None)], key=str)
    assert sorted(got[2], key=str) == sorted([
        ("tt01", None, None), ("tt02", None, None), ("tt03", 7.5, 300), ("tt04", None, None), ("tt05", None, None),
        (None, None, None)], key=str)
    assert writer.row_counts == {0: 7, 2: 6}
    writer.close()

    # A restart on the same checkpoint finds nothing new and writes nothing.
    q = start_refresh(stream, writer, str(tmp_path / "checkpoint"), trigger={"availableNow": True})
    run_until_drained(q)
    assert writer.row_counts == {0: 7, 2: 6}
