"""Per-batch serving versions equal the batch-form snapshot of each replayed file."""

import glob
import os

import pyarrow.parquet as pq

from compare import data_dir, normalised
from reelstream.operators.updates import decode_updates, resolve_updates, serving_snapshot, typed_baseline
from reelstream.plans.serving import replay_refresh
from reelstream.schemas import SERVING_COLUMNS
from reelstream.streaming.runner import replay_files


def _per_file_snapshots(spark, staged, catalog, baseline):
    out = []
    for f in sorted(glob.glob(os.path.join(staged, "*.parquet"))):
        decoded = decode_updates(spark.read.parquet(f))
        if decoded.count() == 0:
            continue
        snap = serving_snapshot(catalog, resolve_updates(decoded, typed_baseline(baseline)))
        out.append(normalised([tuple(r) for r in snap.collect()]))
    return out


def _versions(versions):
    by_batch = {}
    for r in versions.collect():
        by_batch.setdefault(r.batch_id, []).append(tuple(r[c] for c in SERVING_COLUMNS))
    return {b: normalised(rows) for b, rows in by_batch.items()}


def test_every_batch_writes_the_snapshot_of_its_file(spark, tmp_path):
    folder = data_dir("sf0.01")
    catalog = spark.read.parquet(os.path.join(folder, "title_basics.parquet"))
    baseline = spark.read.parquet(os.path.join(folder, "title_ratings.parquet"))
    messages = spark.read.parquet(os.path.join(folder, "update_messages.parquet"))
    versions, staged = replay_refresh(spark, catalog, baseline, messages, str(tmp_path / "run"), 3)
    got = _versions(versions)
    want = _per_file_snapshots(spark, staged, catalog, baseline)
    assert sorted(got) == list(range(len(want)))
    assert sorted(map(repr, got.values())) == sorted(map(repr, want))


def test_restart_resumes_after_the_committed_batch(spark, tmp_path):
    folder = data_dir("sf0.01")
    catalog = spark.read.parquet(os.path.join(folder, "title_basics.parquet"))
    baseline = spark.read.parquet(os.path.join(folder, "title_ratings.parquet"))
    messages = spark.read.parquet(os.path.join(folder, "update_messages.parquet"))
    versions, staged = replay_refresh(spark, catalog, baseline, messages, str(tmp_path / "run"), 3, stops=(1,))
    got = _versions(versions)
    want = _per_file_snapshots(spark, staged, catalog, baseline)
    # Each file is processed by exactly one committed batch, across the stop and restart.
    assert len(got) == len(want)
    assert sorted(map(repr, got.values())) == sorted(map(repr, want))


def test_running_merge_applies_each_batch_once(spark, tmp_path):
    from reelstream.operators.updates import decode_updates as decode
    from reelstream.sources.tables import read_table_stream
    from reelstream.streaming import stats
    from reelstream.streaming.runner import merged_table

    folder = data_dir("sf0.01")

    def per_batch(messages):
        return stats.latest_ratings_batch(decode(messages))

    schema = per_batch(spark.read.parquet(os.path.join(folder, "update_messages.parquet"))).schema
    paths = dict(checkpoint=str(tmp_path / "cp"), table=str(tmp_path / "table"))
    first = merged_table(spark, read_table_stream(spark, folder, "update_messages"), "upsert", per_batch,
                         stats.merge_latest_ratings, schema, **paths)
    rows1 = sorted(map(tuple, stats.latest_ratings_view(first).collect()), key=str)
    second = merged_table(spark, read_table_stream(spark, folder, "update_messages"), "upsert", per_batch,
                          stats.merge_latest_ratings, schema, **paths)
    rows2 = sorted(map(tuple, stats.latest_ratings_view(second).collect()), key=str)
    assert rows1 == rows2 and len(rows1) > 0


def _made_up_messages(spark):
    return spark.range(400000).selectExpr("timestamp_seconds(id) timestamp", "sha2(cast(id as string), 512) value")


def test_staging_sorts_no_file(spark, tmp_path, monkeypatch):
    messages = _made_up_messages(spark)

    def refuse(*columns):
        raise AssertionError("one task would sort a whole file")

    monkeypatch.setattr(type(messages), "sortWithinPartitions", refuse)
    staged = spark.read.parquet(replay_files(messages, str(tmp_path / "topic"), 2))
    spans = staged.groupBy("_metadata.file_path").agg({"timestamp": "min", "value": "count"}).collect()
    assert sorted(r["count(value)"] for r in spans) == [200000, 200000]


def test_staged_files_have_small_row_groups(spark, tmp_path):
    replay_files(_made_up_messages(spark), str(tmp_path / "topic"), 1)
    (path,) = glob.glob(str(tmp_path / "topic" / "*.parquet"))
    found = pq.ParquetFile(path).metadata
    assert max(found.row_group(i).total_byte_size for i in range(found.num_row_groups)) < 20 << 20
