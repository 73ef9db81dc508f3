"""Jobs over tab-separated drop files: scans, header groups, audits, envelope packing.

Input is a numbered-lines frame ``(path, line_no, line)`` (see ``sources.delimited``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.parse import parse_rating, parse_votes
from reelstream.schemas import CATALOG_FIELDS
from reelstream.sources.delimited import (
    DEFAULT_DROP_ROOT,
    headers,
    named_records,
    parent_dir,
    record_map,
    record_ordinals,
    records,
    select_files,
)

BASICS_FILE = "title.basics.tsv"
RATINGS_FILE = "title.ratings.tsv"
REORDERED_RATINGS_FILE = "ratings.reordered.tsv"
UNION_COLUMNS = CATALOG_FIELDS + ["averageRating", "numVotes"]


def producer_files(lines: DataFrame, drop_root: str = DEFAULT_DROP_ROOT) -> DataFrame:
    """The files a producer picks in a drop folder: names ending in '.tsv', case-sensitive."""
    return select_files(lines, suffix=".tsv", drop_root=drop_root)


def scan_tsv(lines: DataFrame, names=(BASICS_FILE,), fields=CATALOG_FIELDS, drop_root=DEFAULT_DROP_ROOT) -> DataFrame:
    return named_records(select_files(lines, names=names, drop_root=drop_root), fields)


def scan_tsv_dir(lines: DataFrame, drop_root=DEFAULT_DROP_ROOT) -> DataFrame:
    recs = records(producer_files(lines, drop_root))
    return recs.select(F.col("path").alias("source_file"), "line_no", record_map().alias("record"))


def union_feeds(lines: DataFrame, columns=UNION_COLUMNS, drop_root=DEFAULT_DROP_ROOT) -> DataFrame:
    """Records of files with different headers, by name; a column a file lacks is NULL."""
    return named_records(producer_files(lines, drop_root), columns)


def header_groups(lines: DataFrame, drop_root=DEFAULT_DROP_ROOT) -> DataFrame:
    """Files grouped by exact header text, so each group can be read with one schema."""
    files = producer_files(lines, drop_root)
    per_file = files.where((F.col("line_no") > 1) & (F.col("line") != "")).groupBy("path").agg(
        F.count(F.lit(1)).alias("_n"))
    h = headers(files).join(per_file, "path", "left")
    return h.groupBy("header").agg(
        F.first("columns").alias("columns"),
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_records"),
    )


def line_audit(lines: DataFrame) -> DataFrame:
    """Per delimited file, counts of blank, short, long and quoted lines.

    Lines are first reduced to counts per (file, field count, blank, quoted), so only
    that small table meets the header.
    """
    h = headers(lines).where(F.col("header").contains("\t")).select(
        "path", F.size("columns").cast("int").alias("n_fields"))
    body = lines.where(F.col("line_no") > 1).select(
        "path",
        (F.col("line") == "").alias("blank"),
        F.size(F.split("line", "\t", -1)).alias("nf"),
        F.col("line").rlike('(^|\t)"').alias("quoted"),
    ).groupBy("path", "blank", "nf", "quoted").agg(F.count(F.lit(1)).alias("c"))
    j = h.join(body, "path", "left")
    nb = ~F.col("blank")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("long")

    return j.groupBy("path", "n_fields").agg(
        total(nb).alias("n_records"),
        total(F.col("blank")).alias("n_blank"),
        total(nb & (F.col("nf") < F.col("n_fields"))).alias("n_short"),
        total(nb & (F.col("nf") > F.col("n_fields"))).alias("n_long"),
        total(F.col("quoted")).alias("n_quote"),
    ).select("path", "n_fields", "n_records", "n_blank", "n_short", "n_long", "n_quote")


def envelope_record() -> "F.Column":
    """A record as sent: every header field (NULLs kept) plus ``source_file``, which
    replaces a header field of that name."""
    fields = F.map_filter(record_map(), lambda k, v: k != "source_file")
    return F.map_concat(fields, F.create_map(F.lit("source_file"), F.col("path")))


def pack_envelopes(lines: DataFrame, size: int = 10, with_value: bool = False) -> DataFrame:
    """Pack each file's records, in line order, into envelopes of ``size``.

    Record ordinals come from ``record_ordinals`` (no window over a whole file); an
    envelope is one group of at most ``size`` records, so every group is bounded.
    """
    recs = record_ordinals(records(lines))
    recs = recs.withColumn("envelope_no", F.floor((F.col("ordinal") - 1) / size).cast("int"))
    aggs = [
        F.count(F.lit(1)).cast("int").alias("batch_size"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    ]
    if with_value:
        record_json = F.to_json(envelope_record(), {"ignoreNullFields": "false"})
        aggs.append(F.array_sort(F.collect_list(F.struct("line_no", record_json.alias("j")))).alias("_recs"))
    env = recs.groupBy(F.col("path").alias("source_file"), "envelope_no").agg(*aggs)
    if with_value:
        env = env.withColumn("value", F.concat(
            F.lit('{"batch_size": '), F.col("batch_size").cast("string"), F.lit(', "records": ['),
            F.array_join(F.transform("_recs", lambda x: x["j"]), ", "), F.lit("]}"))).drop("_recs")
    return env


def publish_files(lines: DataFrame, size: int = 1000, drop_root=DEFAULT_DROP_ROOT) -> DataFrame:
    """Envelopes of ``size`` records for every producer-selected file, with JSON values."""
    return pack_envelopes(producer_files(lines, drop_root), size=size, with_value=True)


def single_record_envelopes(lines: DataFrame, names=(RATINGS_FILE,), drop_root=DEFAULT_DROP_ROOT) -> DataFrame:
    """One envelope ``{"batch_size": 1, "records": [record]}`` per record line."""
    recs = records(select_files(lines, names=names, drop_root=drop_root))
    value = F.to_json(F.struct(F.lit(1).alias("batch_size"), F.array(envelope_record()).alias("records")),
                      {"ignoreNullFields": "false"})
    return recs.select(F.col("path").alias("source_file"), "line_no", value.alias("value"))


def bare_records(lines: DataFrame) -> DataFrame:
    """One message per record with no envelope, as a producer sends with batching off."""
    value = F.to_json(envelope_record(), {"ignoreNullFields": "false"})
    return records(lines).select(F.col("path").alias("source_file"), "line_no", value.alias("value"))


def load_incoming_ratings(lines: DataFrame, names=(RATINGS_FILE, REORDERED_RATINGS_FILE),
                          drop_root=DEFAULT_DROP_ROOT) -> DataFrame:
    recs = scan_tsv(lines, names=names, fields=["tconst", "averageRating", "numVotes"], drop_root=drop_root)
    return recs.select("tconst", parse_rating("averageRating").alias("averageRating"),
                       parse_votes("numVotes").alias("numVotes"), "source_file", "line_no")


def incoming_new_titles(lines: DataFrame, catalog: DataFrame, drop_root=DEFAULT_DROP_ROOT) -> DataFrame:
    keys = catalog.where(F.col("tconst").isNotNull()).select("tconst").distinct()
    recs = scan_tsv(lines, drop_root=drop_root).where(F.col("tconst").isNotNull())
    return recs.join(keys, "tconst", "left_anti")


def merge_incoming_catalog(catalog: DataFrame, lines: DataFrame, listing: DataFrame,
                           drop_root=DEFAULT_DROP_ROOT) -> DataFrame:
    """Upsert the newest drop-file record of each title into the catalog.

    Per title the winner comes from the file modified last (ties by greater path, then
    greater line); it is a ``max`` over a struct, computed partially per key.
    """
    recs = scan_tsv(lines, drop_root=drop_root).where(F.col("tconst").isNotNull())
    mod = listing.select(F.col("path").alias("source_file"), "modified")
    best = recs.join(mod, "source_file", "left").groupBy("tconst").agg(F.max(F.struct(
        "modified", "source_file", "line_no", *[F.col(c) for c in CATALOG_FIELDS])).alias("_b"))
    incoming = best.select(*[F.col(f"_b.{c}").alias(c) for c in CATALOG_FIELDS], F.col("_b.source_file"))
    kept = catalog.join(incoming.select("tconst"), "tconst", "left_anti")
    return kept.select(*CATALOG_FIELDS, "source_file").unionByName(incoming)


def landing_target(dir_col, drop_root=DEFAULT_DROP_ROOT, landing_root="/warehouse/landing"):
    """The landing folder that mirrors a drop folder."""
    return F.concat(F.lit(landing_root.rstrip("/")), F.substring(dir_col, len(drop_root.rstrip("/")) + 1, 1 << 30))


def missing_files(listing: DataFrame, drop_root=DEFAULT_DROP_ROOT, landing_root="/warehouse/landing") -> DataFrame:
    """Local drop-folder files whose name is absent from the matching landing folder."""
    local = listing.where((F.col("side") == "local") & ~F.col("is_dir")).where(
        F.col("dir").rlike("^" + drop_root.rstrip("/") + "/[^/]+/[^/]+$")).select(
        "path", "file_name", landing_target(F.col("dir"), drop_root, landing_root).alias("target_dir"))
    remote = listing.where(F.col("side") == "remote").select(F.col("dir").alias("target_dir"), "file_name")
    return local.join(remote, ["target_dir", "file_name"], "left_anti").select(
        "path", "file_name", F.concat_ws("/", "target_dir", "file_name").alias("target_path"))


def new_file_lines(listing: DataFrame, lines: DataFrame, drop_root=DEFAULT_DROP_ROOT,
                   landing_root="/warehouse/landing") -> DataFrame:
    """Lines of the local files that ``missing_files`` selects, tagged with their target."""
    todo = missing_files(listing, drop_root, landing_root).select(
        "path", "file_name", parent_dir(F.col("target_path")).alias("target_dir"))
    return lines.join(todo, "path").select("target_dir", "file_name", "line_no", "line")


