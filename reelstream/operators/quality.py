"""Data-quality reports: format rules, profiles, duplicates, versions and orphans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.parse import NULL_MARKER
from reelstream.schemas import CATALOG_COLUMNS, CATALOG_FIELDS

KEY_PATTERN = r"^tt[0-9]{7,}\z"
_YEAR_OR_MARKER = r"^([0-9]{4}|\\N)\z"


def _rules(checks) -> "F.Column":
    """The names of the broken rules, in order; a NULL check counts as broken."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks]))


def _four_digits(x):
    return x.rlike(r"^[0-9]{4}\z")


def catalog_rule_breaks(catalog: DataFrame) -> DataFrame:
    """Every catalog row with ``reasons``: the format rules it breaks (may be empty)."""
    c = F.col
    runtime_ok = (c("runtimeMinutes") == NULL_MARKER) | (
        c("runtimeMinutes").rlike(r"^[0-9]+\z") & (F.regexp_replace(c("runtimeMinutes"), r"^0+", "") != ""))
    checks = [
        ("bad_key", c("tconst").rlike(KEY_PATTERN)),
        ("no_type", c("titleType").isNotNull() & (c("titleType") != "")),
        ("no_title", c("primaryTitle").isNotNull() & ~c("primaryTitle").rlike(r"(?U)^\s*$")),
        ("bad_adult", c("isAdult").isin("0", "1")),
        ("bad_start", c("startYear").rlike(_YEAR_OR_MARKER)),
        ("bad_end", c("endYear").rlike(_YEAR_OR_MARKER)),
        ("end_before_start", ~F.coalesce(
            _four_digits(c("startYear")) & _four_digits(c("endYear")) & (c("endYear") < c("startYear")), F.lit(False))),
        ("bad_runtime", runtime_ok),
    ]
    return catalog.withColumn("reasons", _rules(checks))


def baseline_rule_breaks(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every baseline row with ``reasons``; catalog membership is an exact-text semi join."""
    c = F.col
    keys = catalog.where(c("tconst").isNotNull()).select(c("tconst").alias("_k"), F.lit(True).alias("_in")).distinct()
    rating_ok = (c("averageRating") == NULL_MARKER) | (
        c("averageRating").rlike(r"^[0-9]{1,2}\.[0-9]\z")
        & c("averageRating").try_cast("double").between(1.0, 10.0))
    votes_ok = (c("numVotes") == NULL_MARKER) | (
        c("numVotes").rlike(r"^[0-9]+\z") & (F.length(F.regexp_replace(c("numVotes"), r"^0+", "")) <= 10)
        & (F.lpad(F.regexp_replace(c("numVotes"), r"^0+", ""), 10, "0") <= F.lit("2147483647")))
    with_key = ratings.join(keys, ratings["tconst"] == keys["_k"], "left")
    checks = [
        ("bad_key", c("tconst").rlike(KEY_PATTERN)),
        ("bad_rating", rating_ok),
        ("bad_votes", votes_ok),
        ("no_title", c("_in").isNotNull()),
    ]
    return with_key.select(*[ratings[x] for x in ratings.columns], _rules(checks).alias("reasons"))


def failing(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") > 0)


def passing(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons")


def catalog_profile(catalog: DataFrame, columns=CATALOG_COLUMNS) -> DataFrame:
    """Per column: rows, NULLs, null markers, blanks, distinct values and longest value.

    The table is unpivoted to (column, value) and counted per distinct pair first, so the
    distinct count and every other figure come from one partial aggregation.
    """
    long = catalog.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cv")).select("cv.*")
    pairs = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    v = F.col("value")
    return pairs.groupBy("column_name").agg(
        F.sum("c").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("c"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(v == NULL_MARKER, F.col("c"))), F.lit(0)).cast("long").alias("n_marker"),
        F.coalesce(F.sum(F.when(v.rlike(r"(?U)^\s*$"), F.col("c"))), F.lit(0)).cast("long").alias("n_blank"),
        F.count(v).cast("long").alias("n_distinct"),
        F.max(F.char_length(v)).cast("int").alias("max_length"),
    )


def catalog_versions(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows over all columns (NULLs equal), with how often each occurs."""
    return catalog.where(F.col("tconst").isNotNull()).groupBy(*CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))


def duplicate_catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog_versions(catalog).groupBy("tconst").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.array_sort(F.collect_set("source_file")).alias("sources"),
    ).where(F.col("n_rows") >= 2)


def catalog_version_diff(catalog: DataFrame) -> DataFrame:
    """Per key with several versions, the fields whose values differ across its rows.

    A field differs when its smallest and largest values differ, or when some rows hold
    NULL and others do not; both come from partial aggregates.
    """
    fields = [f for f in CATALOG_FIELDS if f != "tconst"]
    aggs = [F.count(F.lit(1)).alias("n_versions")]
    for f in fields:
        aggs += [F.min(f).alias(f"_min_{f}"), F.max(f).alias(f"_max_{f}"), F.count(f).alias(f"_n_{f}")]
    per_key = catalog_versions(catalog).groupBy("tconst").agg(*aggs).where(F.col("n_versions") >= 2)
    changed = F.array_compact(F.array(*[
        F.when((F.col(f"_min_{f}") != F.col(f"_max_{f}"))
               | ((F.col(f"_n_{f}") > 0) & (F.col(f"_n_{f}") < F.col("n_versions"))), F.lit(f))
        for f in fields
    ]))
    return per_key.select("tconst", F.col("n_versions").cast("long"), changed.alias("changed"))


def merge_catalog_redo(catalog: DataFrame, redo_marker: str = "/redo/") -> DataFrame:
    """One row per title: redo-file rows replace others; among candidates the greatest row wins.

    Rows compare on the nine catalog fields in order (NULL lowest), then source_file;
    a redo flag in front makes any redo row beat every other row. It is one ``max`` of a
    struct per key, computed partially before the shuffle.
    """
    is_redo = F.coalesce(F.col("source_file").contains(redo_marker), F.lit(False))
    best = catalog.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(
        F.max(F.struct(is_redo.alias("_redo"), *[F.col(c) for c in CATALOG_COLUMNS])).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in CATALOG_COLUMNS])


def orphan_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    keys = catalog.where(F.col("tconst").isNotNull()).select("tconst").distinct()
    return ratings.join(keys, "tconst", "left_anti")


def orphan_updates(decoded: DataFrame, catalog: DataFrame) -> DataFrame:
    """Update keys that match no catalog key, with record counts and arrival times.

    Records are aggregated per key before the anti join, so a hot key is one row there.
    """
    keys = catalog.where(F.col("tconst").isNotNull()).select("tconst").distinct()
    per_key = decoded.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return per_key.join(keys, "tconst", "left_anti")


def canonical_key(c) -> "F.Column":
    """A title key with padding, case and extra leading zeros removed: 'tt' plus at least
    seven digits. NULL when the text is not a title key at all."""
    t = F.lower(F.trim(c))
    digits = F.regexp_extract(t, r"^tt0*([0-9]+)$", 1)
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    padded = F.when(F.length(digits) < 7, F.lpad(digits, 7, "0")).otherwise(digits)
    return F.when(t.rlike(r"^tt[0-9]+$"), F.concat(F.lit("tt"), padded))


def orphan_key_repairs(update_keys: DataFrame, rating_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orphan keys of the update feed and the baseline with the catalog key they would
    match once padding, case and extra leading zeros are removed (NULL if none).

    Orphans are counted per key first; only the distinct orphans meet the catalog's
    canonical keys, so a key repeated on many rows costs one row in the join.
    """
    keys = catalog.where(F.col("tconst").isNotNull()).select("tconst").distinct()
    canon = keys.select(canonical_key(F.col("tconst")).alias("_canon"), F.col("tconst").alias("_k")).where(
        F.col("_canon").isNotNull()).groupBy("_canon").agg(F.min("_k").alias("repaired_tconst"))

    def orphans(df, feed):
        return df.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(F.count(F.lit(1)).alias("n_rows")).join(
            keys, "tconst", "left_anti").select(F.lit(feed).alias("feed"), "tconst", "n_rows")

    both = orphans(update_keys, "updates").unionByName(orphans(rating_keys, "baseline"))
    return both.withColumn("_canon", canonical_key(F.col("tconst"))).join(canon, "_canon", "left").select(
        "feed", "tconst", "repaired_tconst", "n_rows")
