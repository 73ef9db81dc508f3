"""Totals per title and time over several micro-batches, kept without streaming state."""

import datetime
import glob
import json
import os

from reelstream.plans import topics
from reelstream.schemas import MESSAGE_SCHEMA
from reelstream.session import shared_dir

MINUTES = [(0, "a"), (14, "a"), (15, "b"), (59, "a"), (60, None), (61, "b"), (200, "a"), (200, "a")]


def _topic(spark, folder):
    # Made-up updates, as a folder of several files.
    rows = [(None, json.dumps({"records": [{"tconst": t, "averageRating": "5.0"}]}).encode(), "realtime_data", 0, i,
             datetime.datetime(2026, 12, 1) + datetime.timedelta(minutes=m), 0) for i, (m, t) in enumerate(MINUTES)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(os.path.join(folder, "update_messages.parquet"))


def _state(spark, name):
    return glob.glob(os.path.join(shared_dir(spark), "reelstream", f"{name}-*", "checkpoint", "state"))


def test_sliding_counts_hold_no_state_per_title(spark, tmp_path):
    _topic(spark, str(tmp_path))
    before = _state(spark, "sliding_update_counts")
    rows = topics.sliding_update_counts(spark, str(tmp_path)).selectExpr(
        "unix_timestamp(window_start) - unix_timestamp(timestamp'2026-12-01') s", "window_end - window_start = interval '1' hour ok",
        "n_records", "n_titles").collect()
    want = {}
    for start in range(-60, 240, 15):
        held = [t for m, t in MINUTES if start <= m < start + 60]
        if held:
            want[start * 60] = (True, len(held), len({t for t in held if t}))
    assert {r.s: (r.ok, r.n_records, r.n_titles) for r in rows} == want and len(rows) == len(want)
    assert _state(spark, "sliding_update_counts") == before


def test_batches_add_up(spark, tmp_path, monkeypatch):
    _topic(spark, str(tmp_path))
    jobs = [topics.sliding_update_counts, topics.distinct_titles_per_hour, topics.update_sessions,
            topics.dedup_update_messages, topics.hourly_type_ratings]
    spark.createDataFrame([("a", "movie"), ("b", "short")], "tconst string, titleType string").write.parquet(
        str(tmp_path / "title_basics.parquet"))
    at_once = [sorted(map(str, job(spark, str(tmp_path)).collect())) for job in jobs]
    read = topics.read_table_stream
    monkeypatch.setattr(topics, "read_table_stream", lambda *a: read(*a, max_files_per_trigger=1))
    assert [sorted(map(str, job(spark, str(tmp_path)).collect())) for job in jobs] == at_once
    assert all(at_once)
