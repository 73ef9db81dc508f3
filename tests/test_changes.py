"""A feed of changes rebuilds every version of the table it comes from."""

from collections import Counter

from reelstream.operators.changes import version_changes
from reelstream.plans.serving import apply_changes, serving_change_feed
from reelstream.schemas import SERVING_COLUMNS
from reelstream.streaming.runner import VersionedTable


def _row(key, rating=None, votes=None):
    return (key, "A title", None, "movie", None, "", "90", rating, votes)


def test_changes_rebuild_every_version_with_repeats(spark, tmp_path):
    # Made-up versions: repeated rows, NULLs, an unchanged row, and a gap between version ids.
    versions = {0: [_row("a"), _row("a"), _row("b", 5.0, 1), _row(None)],
                2: [_row("a"), _row("b", 5.0, 1), _row("b", 5.5, 2), _row("b", 5.5, 2), _row(None)],
                3: [_row("b", 5.0, 1)]}
    kinds = ", ".join(f"{c} {'double' if c == 'averageRating' else 'int' if c == 'numVotes' else 'string'}" for c in SERVING_COLUMNS)
    df = spark.createDataFrame([(v, *r) for v, rows in versions.items() for r in rows], f"batch_id int, {kinds}")
    feed = version_changes(df, SERVING_COLUMNS)
    expected, before = {}, Counter()
    for v, rows in versions.items():
        now = Counter(rows)
        expected |= {(v, *r): now[r] - before[r] for r in now | before if now[r] != before[r]}
        before = now
    assert {tuple(r[:-1]): r.change for r in feed.collect()} == expected
    copy = VersionedTable(spark, str(tmp_path / "copy"), spark.createDataFrame([], kinds))
    for _ in range(2):
        apply_changes(copy, feed)
        for v, rows in versions.items():
            assert Counter(map(tuple, copy.current(v + 1).select(*SERVING_COLUMNS).collect())) == Counter(rows)
    assert version_changes(df.limit(0), SERVING_COLUMNS).count() == 0


def test_refreshes_give_a_feed(spark, odd_dir):
    feed = serving_change_feed(spark, odd_dir)
    assert feed.columns == ["batch_id", *SERVING_COLUMNS, "change"]
    first = feed.where("change > 0").agg({"batch_id": "min"}).first()[0]
    assert feed.where("batch_id = " + str(first)).where("change < 0").count() == 0


def test_versions_are_not_dealt_by_their_id(spark):
    versions = spark.range(1000).selectExpr("id % 3 batch_id", "cast(id as string) name")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to be sent around
    try:
        feed = version_changes(versions, ["name"])
        assert "SortMergeJoin" not in feed._jdf.queryExecution().executedPlan().toString()
        assert feed.count() == 1000 + 667  # all rows come, and those of the first two versions go again
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
