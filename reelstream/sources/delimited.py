"""Tab-separated drop files, handled as a table of numbered lines.

The unit of input is a DataFrame of ``(path, line_no, line)`` rows: one row per line of
each file, numbered from 1. ``read_lines`` builds it from real files with Spark's text
source; the test tables arrive in that shape already. Line 1 of a delimited file is its
header. Every later non-blank line is a record: split on tab, named by the header of its
own file, with missing and empty fields NULL, extra fields dropped, and quotes and the
null marker kept as text. The header is joined back to the records by path, after the
records have been reduced to one row per line, so a file of any size is spread over
all tasks.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.schemas import LINES_SCHEMA
from reelstream.session import fresh_path, written
from reelstream.sources.folders import copy_files, list_folders

DEFAULT_DROP_ROOT = "/data/incoming"
log = logging.getLogger(__name__)


def file_name(path: Column) -> Column:
    """Base name: the text after the last '/'."""
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """Folder: the text before the last '/'."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def in_drop_folder(path: Column, drop_root: str = DEFAULT_DROP_ROOT) -> Column:
    """True for files lying directly in a drop folder ``<root>/<batch>/<folder>``."""
    root = drop_root.rstrip("/")
    return path.startswith(root + "/") & (F.size(F.split(F.substring(path, len(root) + 2, 1 << 30), "/", -1)) == 3)


def select_files(lines: DataFrame, names=None, suffix=None, drop_root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """Lines of files directly in a drop folder, by exact name or case-sensitive suffix."""
    cond = in_drop_folder(F.col("path"), drop_root)
    name = file_name(F.col("path"))
    if names is not None:
        cond = cond & name.isin(list(names))
    if suffix is not None:
        cond = cond & name.endswith(suffix)
    return lines.where(cond)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line and the header split into column names."""
    return lines.where(F.col("line_no") == 1).select(
        "path", F.col("line").alias("header"), F.split("line", "\t", -1).alias("columns")
    )


def record_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their fields split on tab."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "path", "line_no", F.split("line", "\t", -1).alias("values")
    )


def records(lines: DataFrame) -> DataFrame:
    """Record lines with their file's header columns: ``path, line_no, columns, values``."""
    return record_lines(lines).join(headers(lines).select("path", "columns"), "path")


def field(name: str) -> Column:
    """The text of one named field of a record, NULL when missing or empty."""
    pos = F.array_position(F.col("columns"), F.lit(name)).cast("int")
    return F.nullif(F.get(F.col("values"), pos - 1), F.lit(""))


def record_map() -> Column:
    """The record as a map from header name to text (first of repeated names)."""
    cols = F.col("columns")
    entries = F.transform(
        cols, lambda h, i: F.struct(h.alias("key"), F.nullif(F.get(F.col("values"), i), F.lit("")).alias("value"))
    )
    firsts = F.filter(entries, lambda e, i: F.array_position(cols, e["key"]) == i + 1)
    return F.map_from_entries(firsts)


def named_records(lines: DataFrame, fields) -> DataFrame:
    """Records with the given fields as text columns, plus ``source_file`` and ``line_no``."""
    recs = records(lines)
    return recs.select(*[field(f).alias(f) for f in fields], F.col("path").alias("source_file"), "line_no")


def record_ordinals(recs: DataFrame, chunk_lines: int = 1 << 16) -> DataFrame:
    """Number each file's records 1, 2, ... in line order, without a window over a whole file.

    Lines are cut into chunks of ``chunk_lines`` line numbers. Records are counted per
    chunk, a running sum over each file's chunks (a small table) gives the count before
    each chunk, and a window inside one chunk numbers the rest; no task holds more than
    one chunk of one file.
    """
    chunked = recs.withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines))
    counts = chunked.groupBy("path", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select(
        "path", "_chunk",
        (F.sum("_n").over(Window.partitionBy("path").orderBy("_chunk")) - F.col("_n")).alias("_before"),
    )
    inner = F.row_number().over(Window.partitionBy("path", "_chunk").orderBy("line_no"))
    return (
        chunked.join(before, ["path", "_chunk"])
        .withColumn("ordinal", (F.col("_before") + inner).cast("long"))
        .drop("_chunk", "_before")
    )


def read_lines(spark: SparkSession, paths, chunk_hint=None) -> DataFrame:
    """Read text files into numbered lines ``(path, line_no, line)``.

    Spark's text source splits large files across tasks and keeps each split's lines in
    order; a line's number is its index inside its split plus the lines of the file's
    earlier splits, found by a running sum over the (small) table of splits.
    """
    return _numbered(spark.read.text(paths))


def _numbered(text: DataFrame) -> DataFrame:
    raw = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = splits.select(
        "path", "_block", "_first",
        (F.sum("_n").over(Window.partitionBy("path").orderBy("_block")) - F.col("_n")).alias("_before"),
    )
    return raw.join(offsets, ["path", "_block"]).select(
        "path",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def read_files(spark: SparkSession, paths) -> DataFrame:
    """Numbered lines of files given by path, whatever their names.

    The files are first copied to the shared folder, under names that Spark's reader shows, so each is
    read whole and as it was at the start. A file that can't be read is logged and left out.
    """
    staged = fresh_path(spark, "files")
    pairs = spark.createDataFrame(
        [(path, f"{staged}/files/{i}") for i, path in enumerate(dict.fromkeys(paths))], "source string, target string")
    copies = written(copy_files(pairs), "file-copies")
    for failed in copies.where("error is not null").toLocalIterator():
        log.warning("skipped %s: %s", failed.source, failed.error)
    good = copies.where("error is null").select(F.col("source").alias("path"), file_name(F.col("target")).alias("_copy"))
    if good.isEmpty():
        return spark.createDataFrame([], LINES_SCHEMA)
    lines = _numbered(spark.read.text(f"{staged}/files")).withColumn("_copy", file_name(F.col("path"))).drop("path")
    return lines.join(good, "_copy").select("path", "line_no", "line")


def drop_folder_files(spark: SparkSession, folders) -> DataFrame:
    """(folder, path) of the files that a producer selects: directly in a folder, with names ending in '.tsv'."""
    found = list_folders(spark.createDataFrame([(f.rstrip("/"),) for f in folders], "folder string"))
    return found.where(F.col("is_file") & F.col("file_name").endswith(".tsv")).select(
        "folder", F.concat_ws("/", "folder", "file_name").alias("path"))


def read_drop_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Numbered lines of a folder's ``*.tsv`` files, the way a producer selects them."""
    return read_files(spark, [r.path for r in drop_folder_files(spark, [directory]).toLocalIterator()])


def read_tsv(spark: SparkSession, paths, schema=None) -> DataFrame:
    """Read tab-separated files that share one header, all values as text.

    Quoting is off, so a stray quote cannot swallow the following lines; each record is
    tagged with the file it came from. Files with different headers must be read one
    header group at a time (see ``operators.delimited.header_groups``).
    """
    reader = spark.read.option("sep", "\t").option("header", True).option("quote", "").option(
        "enforceSchema", False if schema is None else True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths).withColumn("source_file", F.col("_metadata.file_path"))
