"""Drop-file jobs: scans, header groups, audits, packing, publishing and ingest."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.operators import delimited as D
from reelstream.plans.reference_fragments import RATING_SQL, VOTES_SQL
from reelstream.session import fresh_path, written
from reelstream.sources.delimited import drop_folder_files, read_files
from reelstream.sources.folders import copy_files, list_folders
from reelstream.sources.topic import FileTopic
from reelstream.sources.tables import path_status, read_table

log = logging.getLogger(__name__)
LINES, LISTING, CATALOG = "tsv_lines", "file_listing", "title_basics"


def _lines(spark, folder):
    return read_table(spark, folder, LINES)


def scan_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records of the drop folders' title files, named by each file's header."""
    return D.scan_tsv(_lines(spark, folder))


def scan_tsv_dir(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the producer-selected files as a map from header name to text."""
    return D.scan_tsv_dir(_lines(spark, folder))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Records of files with different headers merged by column name."""
    return D.union_feeds(_lines(spark, folder))


def tsv_header_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Producer-selected files grouped by exact header text."""
    return D.header_groups(_lines(spark, folder))


def tsv_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delimited file: blank, short, long and quoted lines."""
    return D.line_audit(_lines(spark, folder))


def pack_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings records packed in file order into envelopes of ten."""
    lines = D.select_files(_lines(spark, folder), names=[D.RATINGS_FILE])
    return D.pack_envelopes(lines, size=10)


def publish_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes every drop file's records to the bulk topic, in envelopes of 1000, and returns the envelopes."""
    envelopes = written(D.publish_files(_lines(spark, folder), size=1000), "envelopes")
    FileTopic(fresh_path(spark, "bulk-topic"), "batch_data").publish(envelopes)
    return envelopes


def publish_paths(spark: SparkSession, topic, files=(), folders=(), size: int | None = None, root: str = "") -> DataFrame:
    """Publishes files named one by one, and the ``*.tsv`` files of whole folders, to a topic.

    Each record is a message of its own, a bare JSON object; with ``size``, messages are envelopes of up
    to so many records of one file. The selection is taken as it is: a file that is named and also lies
    in a folder is published twice. A file that can't be read is logged and skipped. ``root`` is cut
    from the start of the paths that records carry. ``topic`` is a ``KafkaTopic`` or ``FileTopic``.

    Returns the messages: source_file, selected_by ('file' or 'folder'), value, and line_no, or for
    envelopes the columns of ``operators.delimited.pack_envelopes``.
    """
    named = spark.createDataFrame([(path,) for path in files], "path string").withColumn("selected_by", F.lit("file"))
    in_folders = drop_folder_files(spark, folders).select("path", F.lit("folder").alias("selected_by"))
    selection = written(named.unionByName(in_folders), "selection").select(
        F.substring("path", len(root) + 1, 1 << 30).alias("source_file"), "path", "selected_by")
    lines = read_files(spark, [r.path for r in selection.select("path").distinct().toLocalIterator()])
    lines = lines.withColumn("path", F.substring("path", len(root) + 1, 1 << 30))
    messages = D.pack_envelopes(lines, size=size, with_value=True) if size else D.bare_records(lines)
    out = written(messages.join(selection.drop("path"), "source_file"), "messages")
    topic.publish(out)
    return out


def publish_rating_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes each rating line as a single-record envelope to the realtime topic, and returns them."""
    envelopes = written(D.single_record_envelopes(_lines(spark, folder)), "rating-envelopes")
    FileTopic(fresh_path(spark, "realtime-topic"), "realtime_data").publish(envelopes)
    return envelopes


def upload_folders(spark: SparkSession, folders) -> DataFrame:
    """Copies every file of the drop folders that the matching target folder lacks by name.

    ``folders`` is a list of (drop folder, target folder). Only names are compared; subfolders are left
    alone, and missing targets are made. A file counts as loaded only once it is whole: after a stop
    midway, the next run loads what is missing. Returns one row per file in the targets: target_dir,
    file_name, loaded (by this run) and n_lines (of a loaded file).
    """
    pairs = spark.createDataFrame([(d.rstrip("/"), t.rstrip("/")) for d, t in folders], "folder string, target_dir string")
    targets = pairs.select(F.col("target_dir").alias("folder"))
    present = list_folders(targets, create=True).where("is_file").select(F.col("folder").alias("target_dir"), "file_name")
    lacking = list_folders(pairs).where("is_file").join(pairs, "folder").join(present, ["target_dir", "file_name"], "left_anti")
    copies = written(copy_files(lacking.select(
        F.concat_ws("/", "folder", "file_name").alias("source"), F.concat_ws("/", "target_dir", "file_name").alias("target"))), "uploads")
    for failed in copies.where("error is not null").toLocalIterator():
        log.warning("not loaded: %s: %s", failed.source, failed.error)
    done = copies.where("error is null").select("target", "n_lines", F.lit(True).alias("loaded"))
    after = list_folders(targets).where("is_file").select(
        F.col("folder").alias("target_dir"), "file_name", F.concat_ws("/", "folder", "file_name").alias("target"))
    return after.join(done, "target", "left").select("target_dir", "file_name", F.coalesce("loaded", F.lit(False)).alias("loaded"), "n_lines")


def load_incoming_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating records from drop files, whatever their column order."""
    return D.load_incoming_ratings(_lines(spark, folder))


def incoming_new_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Drop-file catalog records for titles the catalog does not have yet."""
    return D.incoming_new_titles(_lines(spark, folder), read_table(spark, folder, CATALOG))


def merge_incoming_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with the newest drop-file record of each title upserted."""
    return D.merge_incoming_catalog(read_table(spark, folder, CATALOG), _lines(spark, folder),
                                    read_table(spark, folder, LISTING))


def missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Local drop files whose name is missing from the matching landing folder."""
    return D.missing_files(read_table(spark, folder, LISTING))


def read_landing(spark: SparkSession, target: str) -> DataFrame:
    """The landing table; empty if nothing was ever loaded. File names stay text, digits or not."""
    schema = "target_dir string, file_name string, line_no long, line string"
    if not path_status(spark, target)[0]:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select("target_dir", "file_name", "line_no", "line")


def ingest_into(spark: SparkSession, listing: DataFrame, lines: DataFrame, target: str) -> int:
    """Append the lines of files not yet in ``target`` (by folder and name); returns files added.

    The target table is partitioned by landing folder and file name, so a file already
    loaded (by this job or listed as present remotely) is never loaded again.
    """
    todo = D.new_file_lines(listing, lines)
    if path_status(spark, target)[0]:
        done = read_landing(spark, target).select("target_dir", "file_name").distinct()
        todo = todo.join(done, ["target_dir", "file_name"], "left_anti")
    todo = todo.persist()
    try:
        n_files = todo.select("target_dir", "file_name").distinct().count()
        if n_files:
            todo.write.mode("append").partitionBy("target_dir", "file_name").parquet(target)
    finally:
        todo.unpersist()
    return n_files


def ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load missing drop files into a landing table, run twice; the second run adds nothing."""
    target = os.path.join(fresh_path(spark, "ingest_new_files"), "landing")
    listing, lines = read_table(spark, folder, LISTING), _lines(spark, folder)
    ingest_into(spark, listing, lines, target)
    ingest_into(spark, listing, lines, target)
    return read_landing(spark, target)


_DROP_FILE = r"regexp_full_match(path, '/data/incoming/[^/]+/[^/]+/{name}')"


def records_sql(name_pattern: str) -> str:
    return f"""
f AS (SELECT * FROM tsv_lines WHERE {_DROP_FILE.format(name=name_pattern)}),
h AS (SELECT path, string_split(line, chr(9)) AS cols FROM f WHERE line_no = 1),
r AS (SELECT f.path, f.line_no, string_split(f.line, chr(9)) AS vals, h.cols
      FROM f JOIN h USING (path) WHERE f.line_no > 1 AND f.line <> '')"""


def field_sql(name: str) -> str:
    return f"nullif(vals[list_position(cols, '{name}')], '') AS {name}"


CATALOG_FIELD_LIST = ", ".join(field_sql(c) for c in D.CATALOG_FIELDS)

SCAN_TSV_SQL = "WITH " + records_sql(r"title\.basics\.tsv") + f"""
SELECT {CATALOG_FIELD_LIST}, path AS source_file, line_no FROM r"""

UNION_FEEDS_SQL = "WITH " + records_sql(r"[^/]*\.tsv") + f"""
SELECT {", ".join(field_sql(c) for c in D.UNION_COLUMNS)}, path AS source_file, line_no FROM r"""

LOAD_INCOMING_RATINGS_SQL = "WITH " + records_sql(r"(title\.ratings|ratings\.reordered)\.tsv") + f""",
t AS (SELECT {field_sql("tconst")}, {field_sql("averageRating")}, {field_sql("numVotes")}, path, line_no FROM r)
SELECT tconst, {RATING_SQL.format(x="averageRating")} AS averageRating, {VOTES_SQL.format(x="numVotes")} AS numVotes,
       path AS source_file, line_no FROM t"""

INCOMING_NEW_TITLES_SQL = "WITH " + records_sql(r"title\.basics\.tsv") + f""",
t AS (SELECT {CATALOG_FIELD_LIST}, path AS source_file, line_no FROM r)
SELECT * FROM t WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)"""

MERGE_INCOMING_CATALOG_SQL = "WITH " + records_sql(r"title\.basics\.tsv") + f""",
t AS (SELECT {CATALOG_FIELD_LIST}, path AS source_file, line_no FROM r),
m AS (SELECT t.*, l.modified FROM t LEFT JOIN file_listing l ON l.path = t.source_file WHERE t.tconst IS NOT NULL),
best AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
             PARTITION BY tconst ORDER BY modified DESC NULLS LAST, source_file DESC, line_no DESC) AS rn FROM m)
         WHERE rn = 1)
SELECT {", ".join(D.CATALOG_FIELDS)}, source_file FROM title_basics WHERE tconst NOT IN (SELECT tconst FROM best)
UNION ALL
SELECT {", ".join(D.CATALOG_FIELDS)}, source_file FROM best"""

TSV_LINE_AUDIT_SQL = """
WITH h AS (SELECT path, len(string_split(line, chr(9))) AS n_fields FROM tsv_lines
           WHERE line_no = 1 AND contains(line, chr(9))),
b AS (SELECT path, line, len(string_split(line, chr(9))) AS nf FROM tsv_lines WHERE line_no > 1)
SELECT h.path, CAST(h.n_fields AS INTEGER) AS n_fields,
       count(b.line) FILTER (WHERE b.line <> '') AS n_records,
       count(b.line) FILTER (WHERE b.line = '') AS n_blank,
       count(b.line) FILTER (WHERE b.line <> '' AND b.nf < h.n_fields) AS n_short,
       count(b.line) FILTER (WHERE b.line <> '' AND b.nf > h.n_fields) AS n_long,
       count(b.line) FILTER (WHERE regexp_matches(b.line, '(^|\t)"')) AS n_quote
FROM h LEFT JOIN b USING (path) GROUP BY h.path, h.n_fields"""

TSV_HEADER_GROUPS_SQL = """
WITH f AS (SELECT * FROM tsv_lines WHERE regexp_full_match(path, '/data/incoming/[^/]+/[^/]+/[^/]*\\.tsv')),
n AS (SELECT path, count(*) FILTER (WHERE line_no > 1 AND line <> '') AS n FROM f GROUP BY path)
SELECT line AS header, string_split(line, chr(9)) AS columns, count(*) AS n_files, sum(n.n) AS n_records
FROM f JOIN n USING (path) WHERE line_no = 1 GROUP BY line"""

PACK_ENVELOPES_SQL = "WITH " + records_sql(r"title\.ratings\.tsv") + """,
o AS (SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no) AS ordinal FROM r)
SELECT path AS source_file, CAST((ordinal - 1) // 10 AS INTEGER) AS envelope_no, CAST(count(*) AS INTEGER) AS batch_size,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM o GROUP BY 1, 2"""

_LOCAL_TODO = """
local AS (
    SELECT path, file_name, '/warehouse/landing' || substr(dir, length('/data/incoming') + 1) AS target_dir
    FROM file_listing
    WHERE side = 'local' AND NOT is_dir AND regexp_full_match(dir, '/data/incoming/[^/]+/[^/]+')
),
todo AS (
    SELECT * FROM local l WHERE NOT EXISTS (
        SELECT 1 FROM file_listing r WHERE r.side = 'remote' AND r.dir = l.target_dir AND r.file_name = l.file_name)
)"""

MISSING_FILES_SQL = "WITH " + _LOCAL_TODO + """
SELECT path, file_name, target_dir || '/' || file_name AS target_path FROM todo"""

INGEST_NEW_FILES_SQL = "WITH " + _LOCAL_TODO + """
SELECT t.target_dir, t.file_name, l.line_no, l.line FROM todo t JOIN tsv_lines l USING (path)"""

FILE_REFERENCE_SQL = {
    "scan_tsv": SCAN_TSV_SQL,
    "union_feeds": UNION_FEEDS_SQL,
    "load_incoming_ratings": LOAD_INCOMING_RATINGS_SQL,
    "incoming_new_titles": INCOMING_NEW_TITLES_SQL,
    "merge_incoming_catalog": MERGE_INCOMING_CATALOG_SQL,
    "tsv_line_audit": TSV_LINE_AUDIT_SQL,
    "tsv_header_groups": TSV_HEADER_GROUPS_SQL,
    "pack_envelopes": PACK_ENVELOPES_SQL,
    "missing_files": MISSING_FILES_SQL,
    "ingest_new_files": INGEST_NEW_FILES_SQL,
}
