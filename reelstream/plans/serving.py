"""Serving-table jobs: decode, resolve, refresh, running merges and update reports."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.operators import titles as T
from reelstream.operators.changes import version_changes, with_changes
from reelstream.operators.ordering import previous_in_order
from reelstream.operators.quality import orphan_key_repairs as _orphan_key_repairs
from reelstream.operators.quality import orphan_updates as _orphan_updates
from reelstream.operators.updates import (
    decode_updates as _decode,
    preview,
    resolve_updates as _resolve,
    serving_snapshot,
    snapshot_row_count,
    typed_baseline as _typed,
)
from reelstream.functions.parse import decimal_of, exact_mean_rating, genre_list, parse_rating_decimal
from reelstream.plans.reference_fragments import (
    DECODED_UPDATES_CTE,
    RATING_DEC_SQL,
    RATING_SQL,
    TITLE_RATINGS_CTE,
    VOTES_SQL,
)
from reelstream.schemas import CATALOG_COLUMNS, SERVING_COLUMNS
from reelstream.session import fresh_path, written
from reelstream.sources.tables import read_messages, read_table, read_table_stream, spread
from reelstream.streaming import stats
from reelstream.streaming.refresh import SnapshotWriter, start_refresh
from reelstream.streaming.runner import (
    VersionedTable,
    merged_table,
    replay_files,
    run_until_drained,
    run_with_stops,
)

CATALOG, BASELINE, UPDATES = "title_basics", "title_ratings", "update_messages"


def _tables(spark, folder):
    catalog, baseline = read_table(spark, folder, CATALOG), read_table(spark, folder, BASELINE)
    return catalog, baseline, read_messages(spark, folder, UPDATES)


def decode_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed update rows, one per record of each realtime message."""
    d = _decode(read_messages(spark, folder, UPDATES))
    return d.select("topic", "partition", "offset", "position", "tconst", "averageRating", "numVotes", "source_file")


def typed_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline rows with ratings and votes parsed like the updates."""
    return _typed(read_table(spark, folder, BASELINE))


def resolve_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Every update joined to its title's baseline rows, gaps filled per column."""
    _, baseline, updates = _tables(spark, folder)
    return _resolve(_decode(updates), _typed(baseline), prefilter=False)


def snapshot_after_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The serving table after one micro-batch holding every update (batch form)."""
    catalog, baseline, updates = _tables(spark, folder)
    return serving_snapshot(catalog, _resolve(_decode(updates), _typed(baseline), prefilter=False))


def refreshed_table(spark: SparkSession, catalog: DataFrame, baseline: DataFrame, messages_stream: DataFrame,
                    base: str) -> DataFrame:
    """Run the refresh over a stream's whole backlog, below the folder ``base``, and read the serving table back."""
    sink = os.path.join(base, "serving")
    writer = SnapshotWriter(catalog, baseline, sink)
    # Without any decoded update the refresh writes nothing, and this table stays.
    no_updates = spark.createDataFrame([], "tconst string, averageRating double, numVotes int")
    spark.createDataFrame([], serving_snapshot(catalog.limit(0), no_updates).schema).write.parquet(sink)
    try:
        run_until_drained(start_refresh(messages_stream, writer, os.path.join(base, "checkpoint"), trigger={"availableNow": True}))
    finally:
        writer.close()
    return spark.read.parquet(sink).select(*SERVING_COLUMNS)


def refresh_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh as a stream over the whole backlog and read the serving table back."""
    return refreshed_table(spark, read_table(spark, folder, CATALOG), read_table(spark, folder, BASELINE),
                           read_table_stream(spark, folder, UPDATES), fresh_path(spark, "refresh_snapshot"))


def replay_refresh(spark: SparkSession, catalog: DataFrame, baseline: DataFrame, messages: DataFrame, base: str,
                   n_files: int, stops=()):
    """Replay a topic table as ``n_files`` ordered files through the refresh stream.

    One serving-table version is kept per micro-batch id (``batch_id`` column). With
    ``stops`` the query is stopped after those numbers of batches and restarted on the same
    checkpoint before draining. Returns the versions and the folder of staged files.
    """
    staged = replay_files(messages, os.path.join(base, "topic"), n_files)
    sink = os.path.join(base, "serving")
    writer = SnapshotWriter(catalog, baseline, sink, per_batch_versions=True)
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(staged)
    checkpoint = os.path.join(base, "checkpoint")
    try:
        run_with_stops(lambda trig: start_refresh(stream, writer, checkpoint, trigger=trig), stops)
    finally:
        writer.close()
    return spark.read.parquet(sink), staged


def _replayed_refresh(spark, folder, name, n_files, stops=()):
    catalog, baseline = read_table(spark, folder, CATALOG), read_table(spark, folder, BASELINE)
    versions, _ = replay_refresh(spark, catalog, baseline, read_table(spark, folder, UPDATES),
                                 fresh_path(spark, name), n_files, stops)
    return versions


def snapshot_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One serving-table version per micro-batch id, replaying the topic in four batches."""
    return _replayed_refresh(spark, folder, "snapshot_per_batch", 4).select("batch_id", *SERVING_COLUMNS)


def apply_changes(copy: VersionedTable, feed: DataFrame) -> None:
    """Brings a copy of the serving table up to date, one batch of the feed after another.

    Each batch becomes a version of the copy, made from the version before, so applying it again changes nothing.
    """
    for row in feed.select("batch_id").distinct().orderBy("batch_id").collect():
        changes = feed.where(F.col("batch_id") == row.batch_id)
        copy.put(with_changes(copy.current(row.batch_id), changes, SERVING_COLUMNS), row.batch_id)


def serving_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The serving rows that each refresh adds or removes, which are also applied to a copy of the table."""
    versions = _replayed_refresh(spark, folder, "serving_change_feed", 4)
    feed = written(version_changes(versions, SERVING_COLUMNS), "serving-changes")
    empty = spark.createDataFrame([], versions.select(*SERVING_COLUMNS).schema)
    apply_changes(VersionedTable(spark, fresh_path(spark, "serving-copy"), empty), feed)
    return feed


def refresh_snapshot_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the refresh after its first batch, restart it on the same checkpoint and drain.

    Returns the serving table written by the last micro-batch, with its batch id.
    """
    versions = _replayed_refresh(spark, folder, "refresh_snapshot_restart", 4, stops=(1,))
    last = versions.agg(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == last).select("batch_id", *SERVING_COLUMNS)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of catalog, baseline, decoded updates and the refreshed serving table."""
    catalog, baseline, updates = _tables(spark, folder)
    decoded = _decode(updates)
    parts = [
        catalog.agg(F.lit("catalog").alias("name"), F.count(F.lit(1)).alias("n")),
        baseline.agg(F.lit("baseline").alias("name"), F.count(F.lit(1)).alias("n")),
        decoded.agg(F.lit("updates").alias("name"), F.count(F.lit(1)).alias("n")),
        snapshot_row_count(catalog, baseline, decoded).select(F.lit("snapshot").alias("name"), "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The first five serving rows in a fixed order."""
    return preview(snapshot_after_backlog(spark, folder))


def snapshot_ratings_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The refreshed serving table summarised by genre."""
    snap = snapshot_after_backlog(spark, folder)
    g = snap.select(F.explode(F.array_distinct(genre_list("genres"))).alias("genre"), "averageRating", "numVotes")
    return g.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("averageRating").alias("n_rated"),
        F.avg("averageRating").alias("avg_rating"),
        F.coalesce(F.sum(F.col("numVotes").cast("long")), F.lit(0)).cast("long").alias("total_votes"))


def _latest_batch(messages: DataFrame) -> DataFrame:
    return stats.latest_ratings_batch(_decode(messages))


def _latest_table(spark, folder, name):
    schema = _latest_batch(read_table(spark, folder, UPDATES)).schema
    return merged_table(spark, read_table_stream(spark, folder, UPDATES), name, _latest_batch,
                        stats.merge_latest_ratings, schema)


def upsert_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Running table of each title's latest rating and votes, merged batch by batch."""
    return stats.latest_ratings_view(_latest_table(spark, folder, "upsert_latest_ratings"))


def _serving_rows(rows: DataFrame, latest: DataFrame, rated: DataFrame) -> DataFrame:
    """Catalog rows with the latest update values, else the baseline values."""
    j = rows.join(latest.select("tconst", F.col("averageRating").alias("_u_r"), F.col("numVotes").alias("_u_v")),
                  "tconst", "left").join(rated, "tconst", "left")
    return j.select(
        *CATALOG_COLUMNS, F.coalesce("_u_r", "rating").alias("averageRating"),
        F.coalesce("_u_v", "votes").alias("numVotes"))


def latest_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct catalog row with its latest update values, else baseline values,
    kept as a running merge.

    The serving table starts from the baseline. Each micro-batch folds its updates into
    the latest-ratings table and then rewrites only the serving rows of the titles it
    touched; both tables are versioned by batch id, so a replayed batch applies once.
    """
    base = fresh_path(spark, "latest_serving_table")
    catalog, baseline = read_table(spark, folder, CATALOG), read_table(spark, folder, BASELINE)
    rows = catalog.select(*CATALOG_COLUMNS).distinct()
    rated = T.title_ratings(baseline).select("tconst", "rating", "votes")
    empty = spark.createDataFrame([], _latest_batch(read_table(spark, folder, UPDATES)).schema)
    latest = VersionedTable(spark, os.path.join(base, "latest"), empty)
    serving = VersionedTable(spark, os.path.join(base, "serving"),
                             _serving_rows(rows, stats.latest_ratings_view(empty), rated))

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = _latest_batch(spread(batch)).persist()
        try:
            latest.put(stats.merge_latest_ratings(latest.current(batch_id), updates), batch_id)
            changed = updates.select("tconst")
            now = stats.latest_ratings_view(latest.current(batch_id + 1).join(changed, "tconst", "left_semi"))
            fresh = _serving_rows(rows.join(changed, "tconst", "left_semi"), now, rated)
            kept = serving.current(batch_id).join(changed, "tconst", "left_anti")
            serving.put(kept.unionByName(fresh), batch_id)
        finally:
            updates.unpersist()

    q = read_table_stream(spark, folder, UPDATES).writeStream.foreachBatch(write).option(
        "checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start()
    run_until_drained(q)
    return serving.current().select(*SERVING_COLUMNS)


def rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose mean update rating is at least one point from the baseline mean.

    Both means are summed on exact decimals, so a difference of exactly one point is
    found no matter in which order the rows were added.
    """
    _, baseline, updates = _tables(spark, folder)
    base = baseline.where(F.col("tconst").isNotNull()).distinct().groupBy("tconst").agg(
        F.try_avg(parse_rating_decimal("averageRating")).alias("_b"),
        exact_mean_rating("averageRating").alias("baseline_rating"))
    upd = _decode(updates).where(F.col("tconst").isNotNull()).groupBy("tconst").agg(
        F.try_avg(decimal_of("averageRating")).alias("_u"), F.avg("averageRating").alias("_u_double"),
        F.count(F.lit(1)).alias("n_updates"))
    exact = F.col("_u").isNotNull() & F.col("_b").isNotNull()
    j = upd.join(base, "tconst").where(F.col("baseline_rating").isNotNull() & F.col("_u_double").isNotNull()).select(
        "tconst", "baseline_rating", "n_updates", "_u", "_b",
        F.when(F.col("_u").isNotNull(), F.col("_u").cast("double")).otherwise(F.col("_u_double")).alias("update_mean"))
    j = j.withColumn("delta", F.when(exact, (F.col("_u") - F.col("_b")).cast("double")).otherwise(
        F.col("update_mean") - F.col("baseline_rating")))
    far = F.when(exact, F.abs(F.col("_u") - F.col("_b")) >= 1).otherwise(F.abs("delta") >= 1.0)
    return j.where(far).select("tconst", "baseline_rating", "update_mean", "n_updates", "delta")


def orphan_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Update keys that match no catalog title, with counts and arrival times."""
    catalog, _, updates = _tables(spark, folder)
    return _orphan_updates(_decode(updates), catalog)


def top_updated_titles(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty titles with the most update records and their share."""
    recs = _decode(read_messages(spark, folder, UPDATES)).where(F.col("tconst").isNotNull())
    counts = recs.groupBy("tconst").agg(F.count(F.lit(1)).alias("n_records"))
    total = recs.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("n_records").desc(), F.col("tconst").asc()).limit(k)
    w = Window.orderBy(F.col("n_records").desc(), F.col("tconst").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tconst", "n_records",
                      (F.col("n_records") / total).alias("share"))


def rating_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each rating update with the title's previous updated rating and the change."""
    recs = _decode(read_messages(spark, folder, UPDATES)).where(
        F.col("tconst").isNotNull() & F.col("averageRating").isNotNull())
    order = ["timestamp", "partition", "offset", "position"]
    p = previous_in_order(recs, "tconst", order, "averageRating", F.date_trunc("second", "timestamp"))
    return p.select("partition", "offset", "position", "tconst", "timestamp", "averageRating",
                    F.col("prev").alias("prev_rating"), (F.col("averageRating") - F.col("prev")).alias("delta"))


DECODE_UPDATES_SQL = "WITH " + DECODED_UPDATES_CTE + """
SELECT topic, "partition", "offset", position, tconst, averageRating, numVotes, source_file FROM decoded"""

TYPED_BASELINE_SQL = f"""
SELECT tconst, {RATING_SQL.format(x="averageRating")} AS averageRating,
       {VOTES_SQL.format(x="numVotes")} AS numVotes, source_file
FROM title_ratings"""

_RESOLVED_CTE = DECODED_UPDATES_CTE + f""",
base AS (
    SELECT tconst, {RATING_SQL.format(x="averageRating")} AS b_rating, {VOTES_SQL.format(x="numVotes")} AS b_votes
    FROM title_ratings
),
resolved AS (
    SELECT d."partition", d."offset", d.position, d.tconst,
           coalesce(d.averageRating, b.b_rating) AS averageRating,
           coalesce(d.numVotes, b.b_votes) AS numVotes
    FROM decoded d LEFT JOIN base b ON d.tconst = b.tconst
),
snapshot AS (
    SELECT c.tconst, c.primaryTitle, c.originalTitle, c.titleType, c.genres, c.startYear, c.runtimeMinutes,
           r.averageRating, r.numVotes
    FROM title_basics c LEFT JOIN resolved r ON c.tconst = r.tconst
)"""

RESOLVE_UPDATES_SQL = "WITH " + _RESOLVED_CTE + """
SELECT "partition", "offset", position, tconst, averageRating, numVotes FROM resolved"""

REFRESH_SNAPSHOT_SQL = "WITH " + _RESOLVED_CTE + "\nSELECT * FROM snapshot"

PREVIEW_SNAPSHOT_SQL = "WITH " + _RESOLVED_CTE + """
SELECT * FROM snapshot
ORDER BY tconst NULLS FIRST, primaryTitle NULLS FIRST, originalTitle NULLS FIRST, titleType NULLS FIRST,
         genres NULLS FIRST, startYear NULLS FIRST, runtimeMinutes NULLS FIRST, averageRating NULLS FIRST,
         numVotes NULLS FIRST
LIMIT 5"""

ROW_COUNTS_SQL = "WITH " + _RESOLVED_CTE + """
SELECT 'catalog' AS name, count(*) AS n FROM title_basics
UNION ALL SELECT 'baseline', count(*) FROM title_ratings
UNION ALL SELECT 'updates', count(*) FROM decoded
UNION ALL SELECT 'snapshot', count(*) FROM snapshot"""

SNAPSHOT_RATINGS_BY_GENRE_SQL = "WITH " + _RESOLVED_CTE + r""",
g AS (
    SELECT unnest(list_distinct(string_split(genres, ','))) AS genre, averageRating, numVotes FROM snapshot
)
SELECT genre, count(*) AS n_rows, count(averageRating) AS n_rated, avg(averageRating) AS avg_rating,
       coalesce(sum(numVotes), 0) AS total_votes
FROM g WHERE genre <> '' AND genre <> chr(92) || 'N'
GROUP BY genre"""

RATING_DRIFT_SQL = "WITH " + DECODED_UPDATES_CTE + "," + TITLE_RATINGS_CTE + f""",
bd AS (
    SELECT tconst, sum({RATING_DEC_SQL.format(x="averageRating")}) AS b_sum,
           count({RATING_DEC_SQL.format(x="averageRating")}) AS b_n
    FROM (SELECT DISTINCT * FROM title_ratings WHERE tconst IS NOT NULL) GROUP BY tconst
),
u AS (
    SELECT tconst, avg(averageRating) AS update_mean, count(*) AS n_updates,
           sum({RATING_DEC_SQL.format(x="rating_text")}) AS u_sum, count({RATING_DEC_SQL.format(x="rating_text")}) AS u_n
    FROM decoded WHERE tconst IS NOT NULL GROUP BY tconst
)
SELECT u.tconst, r.rating AS baseline_rating, u.update_mean, u.n_updates, u.update_mean - r.rating AS delta
FROM u JOIN rated r USING (tconst) JOIN bd USING (tconst)
WHERE r.rating IS NOT NULL AND u.update_mean IS NOT NULL
  AND abs(u.u_sum * bd.b_n - bd.b_sum * u.u_n) >= u.u_n * bd.b_n"""

ORPHAN_UPDATES_SQL = "WITH " + DECODED_UPDATES_CTE + """
SELECT tconst, count(*) AS n_records, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM decoded
WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
GROUP BY tconst"""

TOP_UPDATED_TITLES_SQL = "WITH " + DECODED_UPDATES_CTE + """,
k AS (SELECT tconst, count(*) AS n_records FROM decoded WHERE tconst IS NOT NULL GROUP BY tconst)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, tconst) AS INTEGER) AS rank, tconst, n_records,
       n_records / (SELECT sum(n_records) FROM k) AS share
FROM k ORDER BY n_records DESC, tconst LIMIT 20"""

UPSERT_LATEST_RATINGS_SQL = "WITH " + DECODED_UPDATES_CTE + """
SELECT tconst,
       arg_max(averageRating, ("timestamp", "partition", "offset", position)) FILTER (WHERE averageRating IS NOT NULL)
           AS averageRating,
       arg_max(numVotes, ("timestamp", "partition", "offset", position)) FILTER (WHERE numVotes IS NOT NULL)
           AS numVotes,
       max("timestamp") AS last_update, count(*) AS n_updates
FROM decoded WHERE tconst IS NOT NULL GROUP BY tconst"""

RATING_CHANGE_EVENTS_SQL = "WITH " + DECODED_UPDATES_CTE + """
SELECT "partition", "offset", position, tconst, "timestamp", averageRating,
       lag(averageRating) OVER w AS prev_rating, averageRating - lag(averageRating) OVER w AS delta
FROM decoded WHERE tconst IS NOT NULL AND averageRating IS NOT NULL
WINDOW w AS (PARTITION BY tconst ORDER BY "timestamp", "partition", "offset", position)"""

SERVING_REFERENCE_SQL = {
    "decode_updates": DECODE_UPDATES_SQL,
    "typed_baseline": TYPED_BASELINE_SQL,
    "resolve_updates": RESOLVE_UPDATES_SQL,
    "refresh_snapshot": REFRESH_SNAPSHOT_SQL,
    "preview_snapshot": PREVIEW_SNAPSHOT_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "snapshot_ratings_by_genre": SNAPSHOT_RATINGS_BY_GENRE_SQL,
    "rating_drift": RATING_DRIFT_SQL,
    "orphan_updates": ORPHAN_UPDATES_SQL,
    "top_updated_titles": TOP_UPDATED_TITLES_SQL,
    "upsert_latest_ratings": UPSERT_LATEST_RATINGS_SQL,
    "rating_change_events": RATING_CHANGE_EVENTS_SQL,
}

LATEST_SERVING_TABLE_SQL = "WITH " + DECODED_UPDATES_CTE + "," + TITLE_RATINGS_CTE + """,
latest AS (
    SELECT tconst,
           arg_max(averageRating, ("timestamp", "partition", "offset", position)) FILTER (WHERE averageRating IS NOT NULL)
               AS u_rating,
           arg_max(numVotes, ("timestamp", "partition", "offset", position)) FILTER (WHERE numVotes IS NOT NULL)
               AS u_votes
    FROM decoded WHERE tconst IS NOT NULL GROUP BY tconst
)
SELECT c.tconst, c.primaryTitle, c.originalTitle, c.titleType, c.genres, c.startYear, c.runtimeMinutes,
       coalesce(l.u_rating, r.rating) AS averageRating, coalesce(l.u_votes, r.votes) AS numVotes
FROM (SELECT DISTINCT * FROM title_basics) c
LEFT JOIN latest l ON l.tconst = c.tconst
LEFT JOIN rated r ON r.tconst = c.tconst"""

SERVING_REFERENCE_SQL["latest_serving_table"] = LATEST_SERVING_TABLE_SQL


def orphan_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan keys of the update feed and the baseline, with the catalog key each would
    match after trimming, lower-casing and dropping extra leading zeros."""
    catalog, baseline, updates = _tables(spark, folder)
    return _orphan_key_repairs(_decode(updates).select("tconst"), baseline.select("tconst"), catalog)


_DIGITS_SQL = ("CASE WHEN regexp_extract(lower(trim({x})), '^tt0*([0-9]+)$', 1) = '' THEN '0' ELSE "
               "regexp_extract(lower(trim({x})), '^tt0*([0-9]+)$', 1) END")
_CANON_SQL = ("CASE WHEN regexp_full_match(lower(trim({x})), 'tt[0-9]+') THEN 'tt' || repeat('0', CAST(greatest(0, 7 - length("
              + _DIGITS_SQL + ")) AS INTEGER)) || " + _DIGITS_SQL + " END")

ORPHAN_KEY_REPAIRS_SQL = "WITH " + DECODED_UPDATES_CTE + f""",
keys AS (SELECT DISTINCT tconst FROM title_basics WHERE tconst IS NOT NULL),
canon AS (SELECT {_CANON_SQL.format(x="tconst")} AS c, min(tconst) AS repaired_tconst FROM keys
          WHERE {_CANON_SQL.format(x="tconst")} IS NOT NULL GROUP BY 1),
orphans AS (
    SELECT 'updates' AS feed, tconst, count(*) AS n_rows FROM decoded
    WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM keys) GROUP BY tconst
    UNION ALL
    SELECT 'baseline', tconst, count(*) FROM title_ratings
    WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM keys) GROUP BY tconst
)
SELECT o.feed, o.tconst, c.repaired_tconst, o.n_rows
FROM orphans o LEFT JOIN canon c ON c.c = {_CANON_SQL.format(x="o.tconst")}"""

SERVING_REFERENCE_SQL["orphan_key_repairs"] = ORPHAN_KEY_REPAIRS_SQL
