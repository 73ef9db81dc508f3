"""Catalog and baseline reports, quality checks and catalog merges."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.operators import quality as Q
from reelstream.operators import titles as T
from reelstream.operators.graph import linked_components
from reelstream.operators.title_text import search_index, typo_pairs
from reelstream.functions.text import normalised_text
from reelstream.plans.reference_fragments import DECADE_SQL, TITLE_GENRES_CTE, TITLE_RATINGS_CTE, YEAR_SQL
from reelstream.schemas import CATALOG_COLUMNS
from reelstream.session import fresh_path
from reelstream.sources.tables import read_table

CATALOG, BASELINE = "title_basics", "title_ratings"


def _c(spark, folder):
    return read_table(spark, folder, CATALOG)


def _b(spark, folder):
    return read_table(spark, folder, BASELINE)


def ratings_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: titles, rated titles, mean rating and vote-weighted mean rating."""
    return T.ratings_by_genre(_c(spark, folder), _b(spark, folder))


def top_titles_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per title type, the ten titles with the most baseline votes."""
    return T.top_titles_per_type(_c(spark, folder), _b(spark, folder))


def weighted_rating_top(spark: SparkSession, folder: str) -> DataFrame:
    """The 250 movies with the highest vote-weighted rating (few votes pull toward the mean)."""
    return T.weighted_rating_top(_c(spark, folder), _b(spark, folder))


def titles_per_decade_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles per title type and decade of first release."""
    return T.titles_per_decade_type(_c(spark, folder))


def type_decade_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Titles and mean rating per type and decade, with per-type subtotals and a grand total."""
    return T.type_decade_rollup(_c(spark, folder), _b(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rated titles per whole-number rating bucket."""
    return T.rating_histogram(_c(spark, folder), _b(spark, folder))


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per pair of genres that occur together."""
    return T.genre_pairs(_c(spark, folder))


def top_genres_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Per decade, the three genres with the most titles."""
    return T.top_genres_per_decade(_c(spark, folder))


def title_rank_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Top twenty well-voted titles by rating within each genre, ties included."""
    return T.title_rank_in_genre(_c(spark, folder), _b(spark, folder))


def votes_by_start_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per start year: titles, rated titles, mean rating and total votes."""
    return T.votes_by_start_year(_c(spark, folder), _b(spark, folder))


def runtime_percentiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile runtime per title type."""
    return T.runtime_percentiles_by_type(_c(spark, folder))


def approx_runtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile runtime per title type."""
    return T.approx_runtime_quantiles(_c(spark, folder))


def approx_rating_quantiles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based rating quartiles per genre."""
    return T.approx_rating_quantiles_by_genre(_c(spark, folder), _b(spark, folder))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline rows whose title is not in the catalog."""
    return Q.orphan_ratings(_b(spark, folder), _c(spark, folder))


def duplicate_catalog_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog keys on several rows, with their versions and source files."""
    return Q.duplicate_catalog_keys(_c(spark, folder))


def catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog column: NULLs, null markers, blanks, distinct values and longest value."""
    return Q.catalog_profile(_c(spark, folder))


def catalog_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """For keys delivered in several versions, the fields that differ."""
    return Q.catalog_version_diff(_c(spark, folder))


def merge_catalog_redo(spark: SparkSession, folder: str) -> DataFrame:
    """Fold redo versions into one row per title and write the merged catalog."""
    merged = Q.merge_catalog_redo(_c(spark, folder))
    out = os.path.join(fresh_path(spark, "merge_catalog_redo"), "catalog")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def _checked(spark, name, checked):
    """Write passing rows to a clean table and failing rows to a quarantine table."""
    base = fresh_path(spark, name)
    Q.passing(checked).write.parquet(os.path.join(base, "clean"))
    Q.failing(checked).write.parquet(os.path.join(base, "quarantine"))
    return spark.read.parquet(os.path.join(base, "quarantine"))


def validate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows that break format rules, with every broken rule; passing rows go to a clean table."""
    return _checked(spark, "validate_catalog", Q.catalog_rule_breaks(_c(spark, folder)))


def validate_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline rows that break format rules or name no catalog title; passing rows go to a clean table."""
    return _checked(spark, "validate_baseline", Q.baseline_rule_breaks(_b(spark, folder), _c(spark, folder)))


def same_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Titles sharing a primary title after NFKC, case folding and white-space collapse."""
    c = _c(spark, folder).where(F.col("tconst").isNotNull())
    pairs = c.select("tconst", normalised_text("primaryTitle").alias("norm_title")).where(
        F.col("norm_title").isNotNull() & (F.col("norm_title") != "")).distinct()
    return pairs.groupBy("norm_title").agg(
        F.count(F.lit(1)).alias("n_titles"), F.array_sort(F.collect_list("tconst")).alias("tconsts")).where(
        F.col("n_titles") >= 2)


def typo_title_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of normalised titles that differ by a single character other than a number."""
    return typo_pairs(_c(spark, folder))


def title_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of every title, with the word's weight in a search."""
    return search_index(_c(spark, folder))


def title_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Titles connected through shared normalised primary or original titles."""
    c = _c(spark, folder).where(F.col("tconst").isNotNull())
    edges = c.select("tconst", F.explode(F.array(normalised_text("primaryTitle"), normalised_text("originalTitle"))).alias(
        "text")).where(F.col("text").isNotNull() & (F.col("text") != "")).distinct()
    comp = linked_components(edges, "tconst", "text")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").where(F.col("size") >= 2).select("tconst", "component", "size")


RATINGS_BY_GENRE_SQL = "WITH " + TITLE_GENRES_CTE + "," + TITLE_RATINGS_CTE + """
SELECT genre, count(*) AS n_titles, count(rating) AS n_rated, avg(rating) AS avg_rating,
       sum(rating * votes) FILTER (WHERE rating IS NOT NULL AND votes > 0)
         / sum(votes) FILTER (WHERE rating IS NOT NULL AND votes > 0) AS weighted_rating
FROM tg LEFT JOIN rated USING (tconst) GROUP BY genre"""

TOP_TITLES_PER_TYPE_SQL = "WITH " + TITLE_RATINGS_CTE + """,
tt AS (SELECT DISTINCT tconst, titleType FROM title_basics WHERE tconst IS NOT NULL AND titleType IS NOT NULL),
ranked AS (
    SELECT titleType, CAST(row_number() OVER (PARTITION BY titleType ORDER BY votes DESC, tconst) AS INTEGER) AS rank,
           tconst, votes AS numVotes, rating AS averageRating
    FROM tt JOIN rated USING (tconst) WHERE votes IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10"""

WEIGHTED_RATING_TOP_SQL = "WITH " + TITLE_RATINGS_CTE + """,
movies AS (SELECT DISTINCT tconst FROM title_basics WHERE titleType = 'movie'),
mr AS (SELECT * FROM movies JOIN rated USING (tconst)),
c AS (SELECT avg(rating) AS c FROM mr WHERE rating IS NOT NULL AND votes IS NOT NULL),
scored AS (
    SELECT tconst, rating AS averageRating, votes AS numVotes,
           votes / (votes + 100.0) * rating + 100.0 / (votes + 100.0) * (SELECT c FROM c) AS score
    FROM mr WHERE rating IS NOT NULL AND votes >= 100
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, tconst) AS INTEGER) AS rank, tconst, averageRating, numVotes, score
FROM scored ORDER BY score DESC, tconst LIMIT 250"""

_MEMBERS = f"""
members AS (
    SELECT DISTINCT tconst, titleType, {DECADE_SQL.format(x="startYear")} AS decade FROM title_basics
    WHERE tconst IS NOT NULL AND titleType IS NOT NULL AND {DECADE_SQL.format(x="startYear")} IS NOT NULL
)"""

TITLES_PER_DECADE_TYPE_SQL = "WITH " + _MEMBERS + """
SELECT titleType, decade, count(*) AS n_titles FROM members GROUP BY titleType, decade"""

TYPE_DECADE_ROLLUP_SQL = "WITH " + _MEMBERS + "," + TITLE_RATINGS_CTE + """
SELECT titleType, decade, 0 AS level, count(*) AS n_titles, avg(rating) AS avg_rating
FROM members LEFT JOIN rated USING (tconst) GROUP BY titleType, decade
UNION ALL
SELECT titleType, NULL, 1, count(*), avg(rating)
FROM (SELECT DISTINCT tconst, titleType FROM members) LEFT JOIN rated USING (tconst) GROUP BY titleType
UNION ALL
SELECT NULL, NULL, 2, count(*), avg(rating)
FROM (SELECT DISTINCT tconst FROM members) LEFT JOIN rated USING (tconst) HAVING count(*) > 0"""

RATING_HISTOGRAM_SQL = "WITH " + TITLE_RATINGS_CTE + """
SELECT CASE WHEN rating BETWEEN 1.0 AND 10.0 THEN CAST(floor(rating) AS INTEGER) END AS bucket, count(*) AS n_titles
FROM (SELECT DISTINCT tconst FROM title_basics WHERE tconst IS NOT NULL) JOIN rated USING (tconst)
GROUP BY bucket"""

GENRE_PAIRS_SQL = "WITH " + TITLE_GENRES_CTE + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_titles
FROM tg a JOIN tg b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY a.genre, b.genre"""

TOP_GENRES_PER_DECADE_SQL = "WITH " + TITLE_GENRES_CTE + f""",
td AS (SELECT DISTINCT tconst, {DECADE_SQL.format(x="startYear")} AS decade FROM title_basics
       WHERE tconst IS NOT NULL AND {DECADE_SQL.format(x="startYear")} IS NOT NULL),
counts AS (SELECT decade, genre, count(*) AS n_titles FROM td JOIN tg USING (tconst) GROUP BY decade, genre),
ranked AS (SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY n_titles DESC, genre) AS INTEGER) AS rank,
                  genre, n_titles FROM counts)
SELECT * FROM ranked WHERE rank <= 3"""

TITLE_RANK_IN_GENRE_SQL = "WITH " + TITLE_GENRES_CTE + "," + TITLE_RATINGS_CTE + """,
ranked AS (
    SELECT genre, CAST(rank() OVER (PARTITION BY genre ORDER BY rating DESC) AS INTEGER) AS rank, tconst,
           rating AS averageRating, votes AS numVotes
    FROM tg JOIN rated USING (tconst) WHERE rating IS NOT NULL AND votes >= 100
)
SELECT * FROM ranked WHERE rank <= 20"""

VOTES_BY_START_YEAR_SQL = "WITH " + TITLE_RATINGS_CTE + f""",
ty AS (SELECT DISTINCT tconst, {YEAR_SQL.format(x="startYear")} AS start_year FROM title_basics
       WHERE tconst IS NOT NULL AND {YEAR_SQL.format(x="startYear")} IS NOT NULL)
SELECT start_year, count(*) AS n_titles, count(rating) AS n_rated, avg(rating) AS avg_rating,
       coalesce(sum(votes), 0) AS total_votes
FROM ty LEFT JOIN rated USING (tconst) GROUP BY start_year"""

_RUNTIMES = """
rt AS (SELECT titleType, CAST(runtimeMinutes AS BIGINT) AS runtime FROM title_basics
       WHERE titleType IS NOT NULL AND regexp_full_match(runtimeMinutes, '[0-9]+')
         AND TRY_CAST(runtimeMinutes AS BIGINT) > 0)"""

RUNTIME_PERCENTILES_BY_TYPE_SQL = "WITH " + _RUNTIMES + """,
o AS (SELECT titleType, runtime, row_number() OVER (PARTITION BY titleType ORDER BY runtime) AS pos,
             count(*) OVER (PARTITION BY titleType) AS n FROM rt)
SELECT titleType, n, CAST(min(runtime) FILTER (WHERE pos = ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(min(runtime) FILTER (WHERE pos = ceil(0.9 * n)) AS INTEGER) AS p90
FROM o GROUP BY titleType, n"""

ORPHAN_RATINGS_SQL = """
SELECT * FROM title_ratings
WHERE tconst IS NULL OR tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)"""

DUPLICATE_CATALOG_KEYS_SQL = """
SELECT tconst, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_basics d WHERE d.tconst = k.tconst)) AS n_versions,
       list_sort(list_distinct(list(source_file))) AS sources
FROM title_basics k WHERE tconst IS NOT NULL GROUP BY tconst HAVING count(*) >= 2"""

CATALOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null,
       count(*) FILTER (WHERE {c} = chr(92) || 'N') AS n_marker,
       count(*) FILTER (WHERE regexp_full_match({c}, '[\\s\\p{{Z}}\\x{{85}}]*')) AS n_blank,
       count(DISTINCT {c}) AS n_distinct, CAST(max(length({c})) AS INTEGER) AS max_length
FROM title_basics"""
    for c in CATALOG_COLUMNS
)

MERGE_CATALOG_REDO_SQL = """
WITH c AS (
    SELECT *, coalesce(contains(source_file, '/redo/'), false) AS redo FROM title_basics WHERE tconst IS NOT NULL
)
SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres, source_file
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tconst
        ORDER BY redo DESC, titleType DESC NULLS LAST, primaryTitle DESC NULLS LAST, originalTitle DESC NULLS LAST,
                 isAdult DESC NULLS LAST, startYear DESC NULLS LAST, endYear DESC NULLS LAST,
                 runtimeMinutes DESC NULLS LAST, genres DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM c
) WHERE rn = 1"""

CATALOG_REFERENCE_SQL = {
    "ratings_by_genre": RATINGS_BY_GENRE_SQL,
    "top_titles_per_type": TOP_TITLES_PER_TYPE_SQL,
    "weighted_rating_top": WEIGHTED_RATING_TOP_SQL,
    "titles_per_decade_type": TITLES_PER_DECADE_TYPE_SQL,
    "type_decade_rollup": TYPE_DECADE_ROLLUP_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "genre_pairs": GENRE_PAIRS_SQL,
    "top_genres_per_decade": TOP_GENRES_PER_DECADE_SQL,
    "title_rank_in_genre": TITLE_RANK_IN_GENRE_SQL,
    "votes_by_start_year": VOTES_BY_START_YEAR_SQL,
    "runtime_percentiles_by_type": RUNTIME_PERCENTILES_BY_TYPE_SQL,
    "orphan_ratings": ORPHAN_RATINGS_SQL,
    "duplicate_catalog_keys": DUPLICATE_CATALOG_KEYS_SQL,
    "catalog_profile": CATALOG_PROFILE_SQL,
    "merge_catalog_redo": MERGE_CATALOG_REDO_SQL,
}

_DIFF_FIELDS = ["titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear", "runtimeMinutes",
                "genres"]

CATALOG_VERSION_DIFF_SQL = """
WITH v AS (SELECT DISTINCT * FROM title_basics WHERE tconst IS NOT NULL),
k AS (
    SELECT tconst, count(*) AS n_versions, """ + ", ".join(
    f"count(DISTINCT {f}) + max(CASE WHEN {f} IS NULL THEN 1 ELSE 0 END) AS d_{f}" for f in _DIFF_FIELDS) + """
    FROM v GROUP BY tconst HAVING count(*) >= 2
)
SELECT tconst, n_versions, list_filter([""" + ", ".join(
    f"CASE WHEN d_{f} > 1 THEN '{f}' END" for f in _DIFF_FIELDS) + """], lambda x: x IS NOT NULL) AS changed
FROM k"""

_KEY_RE = "tt[0-9]{7,}"

VALIDATE_CATALOG_SQL = f"""
WITH c AS (
    SELECT *, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(tconst, '{_KEY_RE}'), false) THEN 'bad_key' END,
        CASE WHEN titleType IS NULL OR titleType = '' THEN 'no_type' END,
        CASE WHEN primaryTitle IS NULL OR regexp_full_match(primaryTitle, '\\s*') THEN 'no_title' END,
        CASE WHEN isAdult IS NULL OR isAdult NOT IN ('0', '1') THEN 'bad_adult' END,
        CASE WHEN NOT coalesce(regexp_full_match(startYear, '[0-9]{{4}}') OR startYear = chr(92) || 'N', false)
             THEN 'bad_start' END,
        CASE WHEN NOT coalesce(regexp_full_match(endYear, '[0-9]{{4}}') OR endYear = chr(92) || 'N', false)
             THEN 'bad_end' END,
        CASE WHEN coalesce(regexp_full_match(startYear, '[0-9]{{4}}') AND regexp_full_match(endYear, '[0-9]{{4}}')
                           AND endYear < startYear, false) THEN 'end_before_start' END,
        CASE WHEN NOT coalesce(runtimeMinutes = chr(92) || 'N'
                               OR (regexp_full_match(runtimeMinutes, '[0-9]+')
                                   AND TRY_CAST(runtimeMinutes AS HUGEINT) > 0), false)
             THEN 'bad_runtime' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM title_basics
)
SELECT * FROM c WHERE len(reasons) > 0"""

VALIDATE_BASELINE_SQL = f"""
WITH r AS (
    SELECT *, list_filter([
        CASE WHEN NOT coalesce(regexp_full_match(tconst, '{_KEY_RE}'), false) THEN 'bad_key' END,
        CASE WHEN NOT coalesce(averageRating = chr(92) || 'N'
                               OR (regexp_full_match(averageRating, '[0-9]{{1,2}}\\.[0-9]')
                                   AND TRY_CAST(averageRating AS DOUBLE) BETWEEN 1.0 AND 10.0), false)
             THEN 'bad_rating' END,
        CASE WHEN NOT coalesce(numVotes = chr(92) || 'N'
                               OR (regexp_full_match(numVotes, '[0-9]+')
                                   AND TRY_CAST(numVotes AS HUGEINT) <= 2147483647), false)
             THEN 'bad_votes' END,
        CASE WHEN tconst IS NULL OR tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
             THEN 'no_title' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM title_ratings
)
SELECT * FROM r WHERE len(reasons) > 0"""

CATALOG_REFERENCE_SQL.update({
    "catalog_version_diff": CATALOG_VERSION_DIFF_SQL,
    "validate_catalog": VALIDATE_CATALOG_SQL,
    "validate_baseline": VALIDATE_BASELINE_SQL,
})
