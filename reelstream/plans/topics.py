"""Topic jobs: routing and landing the bulk topic, audits, and streaming update statistics."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.operators import messages as M
from reelstream.plans.reference_fragments import DECODED_UPDATES_CTE
from reelstream.schemas import CATALOG_COLUMNS, RATING_COLUMNS
from reelstream.session import fresh_path
from reelstream.sources.tables import read_messages, read_table, read_table_stream
from reelstream.streaming import stats
from reelstream.streaming.landing import landed_index, read_landed_records, start_landing
from reelstream.streaming.runner import batch_parts, replay_files, result_table, run_until_drained, run_with_stops

UPDATES, BULK = "update_messages", "bulk_messages"
# Landing routes of the catalog's and the baseline's files.
CATALOG_ROUTE, RATINGS_ROUTE = "title.basics.tsv.json", "title.ratings.tsv.json"


def _u(spark, folder):
    return read_messages(spark, folder, UPDATES)


def _bulk(spark, folder):
    return read_messages(spark, folder, BULK)


def route_key(spark: SparkSession, folder: str) -> DataFrame:
    """Landing route of each bulk message, NULL when it cannot be routed."""
    return M.route_key(_bulk(spark, folder))


def landed_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes and records that landing puts under each route."""
    return M.landed_route_counts(_bulk(spark, folder))


def route_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Routes fed by envelopes from more than one source folder."""
    return M.route_collisions(_bulk(spark, folder))


def land_all(stream: DataFrame, base: str) -> str:
    """Land a stream of bulk messages until it is drained; returns the landing zone below ``base``."""
    root = os.path.join(base, "landing")
    run_until_drained(start_landing(stream, root, os.path.join(base, "checkpoint"), trigger={"availableNow": True}))
    return root


def scan_catalog_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the bulk topic and reads the catalog records under the basics route."""
    root = land_all(read_table_stream(spark, folder, BULK), fresh_path(spark, "scan_catalog_envelopes"))
    return read_landed_records(spark, root, CATALOG_ROUTE, CATALOG_COLUMNS)


def scan_rating_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the bulk topic and reads the rating records under the ratings route."""
    root = land_all(read_table_stream(spark, folder, BULK), fresh_path(spark, "scan_rating_envelopes"))
    return read_landed_records(spark, root, RATINGS_ROUTE, RATING_COLUMNS)


def envelope_size_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes whose declared batch size is missing or wrong."""
    return M.envelope_size_audit(_u(spark, folder).unionByName(_bulk(spark, folder)))


def partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offsets, times and late producer timestamps."""
    return M.partition_offsets(_u(spark, folder).unionByName(_bulk(spark, folder)))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages more than ten minutes behind their partition's high-water mark."""
    return M.late_messages(_u(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write failing update messages with their reason to a quarantine table, and all others to a clean one."""
    quarantine, _clean = split_messages(spark, _u(spark, folder), fresh_path(spark, "quarantine_bad_messages"))
    return spark.read.parquet(quarantine).select(*M.MESSAGE_KEY, "reason")


def split_messages(spark: SparkSession, messages: DataFrame, root: str) -> tuple[str, str]:
    """Writes failing messages and, unchanged, all others; returns the folders of both tables."""
    folders = os.path.join(root, "quarantine"), os.path.join(root, "clean")
    for part, path in zip(M.quarantine_split(messages), folders):
        part.write.parquet(path)
    return folders


def land_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Land the bulk topic from the earliest offset, one folder per route, checkpointed."""
    return landed_index(spark, land_all(read_table_stream(spark, folder, BULK), fresh_path(spark, "land_topic")))


def land_topic_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic replayed as four files, stopping after one and two batches, then draining."""
    base = fresh_path(spark, "land_topic_restart")
    staged = replay_files(_bulk(spark, folder), os.path.join(base, "topic"), 4)
    schema = read_table(spark, folder, BULK).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(staged)
    root, checkpoint = os.path.join(base, "landing"), os.path.join(base, "checkpoint")
    run_with_stops(lambda trig: start_landing(stream, root, checkpoint, trigger=trig), stops=(1, 1))
    return landed_index(spark, root)


def dedup_update_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct update message body: its first copy and copy count."""
    parts = batch_parts(spark, read_table_stream(spark, folder, UPDATES), "dedup_update_messages", M.first_copies)
    return M.first_copies(parts, "n_copies")


def update_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Update messages and decoded records per one-minute window."""
    t = result_table(spark, stats.messages_per_window(read_table_stream(spark, folder, UPDATES), "1 minute"),
                     "update_rate_per_minute")
    return t.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages",
                    F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"))


def _titles_per_window(spark, folder, name, duration):
    return batch_parts(spark, read_table_stream(spark, folder, UPDATES), name,
                       lambda messages: stats.titles_per_window(messages, duration))


def distinct_titles_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records and exact distinct titles per hour."""
    t = stats.window_totals(_titles_per_window(spark, folder, "distinct_titles_per_hour", "1 hour"), "1 hour", "1 hour")
    return t.select(F.col("w.start").alias("window_start"), "n_records", "n_titles")


def sliding_update_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and distinct titles in one-hour windows sliding every fifteen minutes."""
    quarters = _titles_per_window(spark, folder, "sliding_update_counts", "15 minutes")
    t = stats.window_totals(quarters, "1 hour", "15 minutes")
    return t.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_records", "n_titles")


def approx_distinct_titles_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Records and a sketch estimate of distinct titles per hour."""
    t = result_table(spark, stats.approx_titles_per_window(read_table_stream(spark, folder, UPDATES)),
                     "approx_distinct_titles_per_hour")
    return t.select(F.col("w.start").alias("window_start"), "n_records", "n_titles_approx")


def update_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each title's updates, split by thirty quiet minutes.

    Each batch is reduced to one-minute cells per title; sessions are then built from
    the cells, whose number per title is bounded by its time span.
    """
    cells = batch_parts(spark, read_table_stream(spark, folder, UPDATES), "update_sessions", stats.session_cells)
    return stats.sessions_from_cells(stats.merge_cells(cells)).select("tconst", "session_start", "session_end", "n_records")


def approx_top_updated_titles(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most updated titles from one frequent-items sketch over the stream."""
    t = result_table(spark, stats.frequent_titles_sketch(read_table_stream(spark, folder, UPDATES)),
                     "approx_top_updated_titles")
    est = t.select(F.posexplode(F.expr(f"approx_top_k_estimate(sketch, {int(k)})")).alias("i", "e"))
    return est.select((F.col("i") + 1).cast("int").alias("rank"), F.col("e.item").alias("tconst"),
                      F.col("e.count").cast("double").alias("est_records"))


def hourly_type_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating updates per hour and title type.

    Each batch is reduced to per-title hourly counts and rating sums; the catalog's
    title types are joined to that table afterwards, so a hot title is one row per hour
    in the join instead of all of its records.
    """
    per_title = batch_parts(spark, read_table_stream(spark, folder, UPDATES), "hourly_type_ratings",
                            stats.hourly_title_ratings)
    t = stats.hourly_type_ratings(per_title, read_table(spark, folder, "title_basics"))
    return t.select(F.col("w.start").alias("window_start"), "titleType", "n_records", "avg_rating")


def update_counts_per_title(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-title totals of records, messages and arrival times."""
    from reelstream.operators.updates import decode_updates
    from reelstream.streaming.runner import merged_table

    def per_batch(messages):
        return stats.title_counts_batch(decode_updates(messages))

    schema = per_batch(read_table(spark, folder, UPDATES)).schema
    return merged_table(spark, read_table_stream(spark, folder, UPDATES), "update_counts_per_title", per_batch,
                        stats.merge_title_counts, schema)


def _route_sql(unroutable: str) -> str:
    return f"""
msg AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
    FROM bulk_messages
),
routed AS (
    SELECT topic, "partition", "offset",
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.records') = 'ARRAY'
                     AND json_type(j, '$.records[0]') = 'OBJECT' THEN
                CASE WHEN json_type(j, '$.records[0].source_file') IS NULL THEN 'unknown_file.json'
                     WHEN json_type(j, '$.records[0].source_file') = 'VARCHAR'
                     THEN regexp_extract(json_extract_string(j, '$.records[0].source_file'), '[^/]*$') || '.json'
                     ELSE {unroutable} END
                ELSE {unroutable} END AS route,
           CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.records') = 'ARRAY'
                THEN CAST(json_array_length(j, '$.records') AS INTEGER) END AS n_records
    FROM msg
)"""


ROUTE_KEY_SQL = "WITH " + _route_sql("NULL") + """
SELECT topic, "partition", "offset", route FROM routed"""

LAND_TOPIC_SQL = "WITH " + _route_sql("'rejected'") + """
SELECT topic, "partition", "offset", route, n_records FROM routed"""

LANDED_ROUTE_COUNTS_SQL = "WITH " + _route_sql("'rejected'") + """
SELECT route, count(*) AS n_messages, coalesce(sum(n_records), 0) AS n_records FROM routed GROUP BY route"""

_ALL_MESSAGES = """
allm AS (SELECT topic, "partition", "offset", "timestamp" FROM update_messages
         UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM bulk_messages),
marked AS (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM allm
)"""

PARTITION_OFFSETS_SQL = "WITH " + _ALL_MESSAGES + """
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE "timestamp" < high_mark) AS n_late
FROM marked GROUP BY topic, "partition\""""

LATE_MESSAGES_SQL = """
WITH marked AS (
    SELECT topic, "partition", "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM update_messages
)
SELECT topic, "partition", "offset", "timestamp", high_mark,
       CAST(floor((epoch_us(high_mark) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lateness
FROM marked WHERE epoch_us(high_mark) - epoch_us("timestamp") > 600000000"""

UPDATE_RATE_PER_MINUTE_SQL = """
WITH m AS (
    SELECT "timestamp",
           CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
    FROM update_messages
)
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       count(*) AS n_messages,
       coalesce(sum(CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.records') = 'ARRAY'
                         THEN json_array_length(j, '$.records') END), 0) AS n_records
FROM m GROUP BY 1, 2"""

DISTINCT_TITLES_PER_HOUR_SQL = "WITH " + DECODED_UPDATES_CTE + """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS n_records,
       count(DISTINCT tconst) AS n_titles
FROM decoded GROUP BY 1"""

SLIDING_UPDATE_COUNTS_SQL = "WITH " + DECODED_UPDATES_CTE + """,
w AS (SELECT tconst, time_bucket(INTERVAL 15 MINUTE, "timestamp") - INTERVAL 15 MINUTE * k AS window_start
      FROM decoded, range(4) AS r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_records,
       count(DISTINCT tconst) AS n_titles
FROM w GROUP BY 1, 2"""

UPDATE_COUNTS_PER_TITLE_SQL = "WITH " + DECODED_UPDATES_CTE + """
SELECT tconst, count(*) AS n_records, count(DISTINCT (topic, "partition", "offset")) AS n_messages,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM decoded WHERE tconst IS NOT NULL GROUP BY tconst"""

HOURLY_TYPE_RATINGS_SQL = "WITH " + DECODED_UPDATES_CTE + """,
types AS (SELECT DISTINCT tconst, titleType FROM title_basics WHERE tconst IS NOT NULL AND titleType IS NOT NULL)
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, titleType, count(*) AS n_records,
       avg(averageRating) AS avg_rating
FROM decoded JOIN types USING (tconst) GROUP BY 1, 2"""

UPDATE_SESSIONS_SQL = "WITH " + DECODED_UPDATES_CTE + """,
g AS (
    SELECT tconst, "timestamp",
           CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w >= INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM decoded WHERE tconst IS NOT NULL
    WINDOW w AS (PARTITION BY tconst ORDER BY "timestamp")
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY tconst ORDER BY "timestamp", starts DESC
                                  ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT tconst, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n_records
FROM s GROUP BY tconst, sid"""

DEDUP_UPDATE_MESSAGES_SQL = """
SELECT arg_min(topic, ("timestamp", "partition", "offset")) AS topic,
       arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       min("timestamp") AS "timestamp", value, count(*) AS n_copies
FROM update_messages GROUP BY value"""

TOPIC_REFERENCE_SQL = {
    "route_key": ROUTE_KEY_SQL,
    "land_topic": LAND_TOPIC_SQL,
    "land_topic_restart": LAND_TOPIC_SQL,
    "landed_route_counts": LANDED_ROUTE_COUNTS_SQL,
    "partition_offsets": PARTITION_OFFSETS_SQL,
    "late_messages": LATE_MESSAGES_SQL,
    "update_rate_per_minute": UPDATE_RATE_PER_MINUTE_SQL,
    "distinct_titles_per_hour": DISTINCT_TITLES_PER_HOUR_SQL,
    "sliding_update_counts": SLIDING_UPDATE_COUNTS_SQL,
    "update_counts_per_title": UPDATE_COUNTS_PER_TITLE_SQL,
    "hourly_type_ratings": HOURLY_TYPE_RATINGS_SQL,
    "update_sessions": UPDATE_SESSIONS_SQL,
    "dedup_update_messages": DEDUP_UPDATE_MESSAGES_SQL,
}

_ALL_VALUES = """
mv AS (
    SELECT topic, "partition", "offset",
           CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
    FROM (SELECT * FROM update_messages UNION ALL SELECT * FROM bulk_messages)
)"""

ENVELOPE_SIZE_AUDIT_SQL = "WITH " + _ALL_VALUES + """,
a AS (
    SELECT topic, "partition", "offset",
           CASE WHEN json_type(j, '$.batch_size') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract(j, '$.batch_size') AS INTEGER) END AS declared,
           CAST(json_array_length(j, '$.records') AS INTEGER) AS actual
    FROM mv WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.records') = 'ARRAY'
)
SELECT * FROM a WHERE declared IS NULL OR declared <> actual"""

QUARANTINE_BAD_MESSAGES_SQL = """
WITH m AS (
    SELECT topic, "partition", "offset",
           CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
    FROM update_messages
),
c AS (
    SELECT topic, "partition", "offset",
        CASE
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
            WHEN NOT json_exists(j, '$.records') AND json_exists(j, '$.tconst') THEN 'bare_record'
            WHEN json_type(j, '$.records') IS DISTINCT FROM 'ARRAY' OR json_array_length(j, '$.records') = 0
                THEN 'no_records'
            WHEN EXISTS (SELECT 1 FROM unnest(json_extract(j, '$.records[*]')) t(e) WHERE json_type(e) <> 'OBJECT')
                THEN 'null_record'
            WHEN EXISTS (SELECT 1 FROM unnest(json_extract(j, '$.records[*]')) t(e)
                         WHERE json_type(e, '$.tconst') IS NULL OR json_type(e, '$.tconst') = 'NULL')
                THEN 'no_key'
        END AS reason
    FROM m
)
SELECT * FROM c WHERE reason IS NOT NULL"""

ROUTE_COLLISIONS_SQL = """
WITH m AS (
    SELECT CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j FROM bulk_messages
),
s AS (
    SELECT json_extract_string(j, '$.records[0].source_file') AS sf FROM m
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.records') = 'ARRAY' AND json_type(j, '$.records[0]') = 'OBJECT'
      AND json_type(j, '$.records[0].source_file') = 'VARCHAR'
),
d AS (SELECT DISTINCT regexp_extract(sf, '[^/]*$') || '.json' AS route,
             CASE WHEN contains(sf, '/') THEN regexp_extract(sf, '^(.*)/[^/]*$', 1) ELSE '' END AS folder FROM s)
SELECT route, CAST(count(*) AS INTEGER) AS n_folders, list_sort(list(folder)) AS folders
FROM d GROUP BY route HAVING count(*) >= 2"""


def routed_records_sql(file_name: str, fields) -> str:
    cols = ", ".join(f"json_extract_string(j, '$.records[' || p || '].{f}') AS {f}" for f in fields)
    return f"""
WITH m AS (
    SELECT CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j FROM bulk_messages
),
routed AS (
    SELECT j FROM m
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.records') = 'ARRAY' AND json_type(j, '$.records[0]') = 'OBJECT'
      AND json_type(j, '$.records[0].source_file') = 'VARCHAR'
      AND regexp_extract(json_extract_string(j, '$.records[0].source_file'), '[^/]*$') = '{file_name}'
),
p AS (SELECT j, unnest(range(CAST(json_array_length(j, '$.records') AS BIGINT))) AS p FROM routed)
SELECT {cols} FROM p"""


SCAN_CATALOG_ENVELOPES_SQL = routed_records_sql("title.basics.tsv", CATALOG_COLUMNS)
SCAN_RATING_ENVELOPES_SQL = routed_records_sql("title.ratings.tsv", RATING_COLUMNS)

TOPIC_REFERENCE_SQL.update({
    "envelope_size_audit": ENVELOPE_SIZE_AUDIT_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
    "route_collisions": ROUTE_COLLISIONS_SQL,
    "scan_catalog_envelopes": SCAN_CATALOG_ENVELOPES_SQL,
    "scan_rating_envelopes": SCAN_RATING_ENVELOPES_SQL,
})
