"""Title-level facts and the catalog reports built on them.

A title is a distinct non-NULL ``tconst`` of the catalog, compared as exact text. Its
rating is the mean parsed rating over its distinct baseline rows and its votes the
largest parsed vote count. Every report first reduces rows to one per title (or per
title and attribute) with partial aggregation, so a key repeated on a third of all rows
costs no more than any other; only then are the small per-title tables joined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstream.functions.parse import decade_of, exact_mean_rating, genre_list, parse_runtime, parse_votes, parse_year


def keyed(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("tconst").isNotNull())


def title_ratings(ratings: DataFrame) -> DataFrame:
    """Per title: ``rating`` (mean over distinct rows), ``votes`` (largest) and ``n_rows``."""
    return (
        ratings.where(F.col("tconst").isNotNull()).distinct()
        .groupBy("tconst")
        .agg(
            exact_mean_rating("averageRating").alias("rating"),
            F.max(parse_votes("numVotes")).alias("votes"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def title_genres(catalog: DataFrame) -> DataFrame:
    """Distinct ``(tconst, genre)`` pairs over all rows of each title."""
    return keyed(catalog).select("tconst", F.explode(genre_list("genres")).alias("genre")).distinct()


def title_decades(catalog: DataFrame) -> DataFrame:
    return keyed(catalog).select("tconst", decade_of("startYear").alias("decade")).where(
        F.col("decade").isNotNull()).distinct()


def title_types(catalog: DataFrame) -> DataFrame:
    return keyed(catalog).select("tconst", "titleType").where(F.col("titleType").isNotNull()).distinct()


def titles(catalog: DataFrame) -> DataFrame:
    return keyed(catalog).select("tconst").distinct()


def ratings_by_genre(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    t = title_genres(catalog).join(title_ratings(ratings), "tconst", "left")
    weighted = (F.col("rating").isNotNull()) & (F.col("votes") > 0)
    return t.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("avg_rating"),
        (F.sum(F.when(weighted, F.col("rating") * F.col("votes")))
         / F.sum(F.when(weighted, F.col("votes").cast("long")))).alias("weighted_rating"),
    )


def top_titles_per_type(catalog: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per title type, the ``k`` titles with the most votes (ties by smaller tconst).

    The filter on ``row_number`` lets Spark insert a partial per-group limit before the
    shuffle, so each type ships at most ``k`` rows per task.
    """
    t = title_types(catalog).join(title_ratings(ratings).where(F.col("votes").isNotNull()), "tconst")
    w = Window.partitionBy("titleType").orderBy(F.col("votes").desc(), F.col("tconst").asc())
    return t.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "titleType", F.col("rank").cast("int"), "tconst", F.col("votes").alias("numVotes"),
        F.col("rating").alias("averageRating"),
    )


def weighted_rating_top(catalog: DataFrame, ratings: DataFrame, m: int = 100, k: int = 250) -> DataFrame:
    """Top ``k`` movies by ``v/(v+m)*R + m/(v+m)*C``, C the mean rating over rated movies."""
    movies = keyed(catalog).where(F.col("titleType") == "movie").select("tconst").distinct()
    mr = movies.join(title_ratings(ratings), "tconst")
    c = mr.where(F.col("rating").isNotNull() & F.col("votes").isNotNull()).agg(F.avg("rating")).scalar()
    v = F.col("votes").cast("double")
    scored = mr.where(F.col("rating").isNotNull() & (F.col("votes") >= m)).select(
        "tconst", F.col("rating").alias("averageRating"), F.col("votes").alias("numVotes"),
        (v / (v + m) * F.col("rating") + F.lit(float(m)) / (v + m) * c).alias("score"),
    )
    top = scored.orderBy(F.col("score").desc(), F.col("tconst").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("tconst").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tconst", "averageRating", "numVotes", "score")


def titles_per_decade_type(catalog: DataFrame) -> DataFrame:
    members = keyed(catalog).select("tconst", "titleType", decade_of("startYear").alias("decade")).where(
        F.col("titleType").isNotNull() & F.col("decade").isNotNull()).distinct()
    return members.groupBy("titleType", "decade").agg(F.count(F.lit(1)).alias("n_titles"))


def type_decade_rollup(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles and mean rating per (type, decade), per type, and overall.

    Each level counts a title once, so each is its own aggregation over distinct members.
    """
    members = keyed(catalog).select("tconst", "titleType", decade_of("startYear").alias("decade")).where(
        F.col("titleType").isNotNull() & F.col("decade").isNotNull()).distinct()
    rated = title_ratings(ratings).select("tconst", "rating")
    aggs = [F.count(F.lit(1)).alias("n_titles"), F.avg("rating").alias("avg_rating")]
    lvl0 = members.join(rated, "tconst", "left").groupBy("titleType", "decade").agg(*aggs).select(
        "titleType", "decade", F.lit(0).alias("level"), "n_titles", "avg_rating")
    lvl1 = members.select("tconst", "titleType").distinct().join(rated, "tconst", "left").groupBy(
        "titleType").agg(*aggs).select("titleType", F.lit(None).cast("int").alias("decade"),
                                       F.lit(1).alias("level"), "n_titles", "avg_rating")
    lvl2 = members.select("tconst").distinct().join(rated, "tconst", "left").agg(*aggs).where(
        F.col("n_titles") > 0).select(F.lit(None).cast("string").alias("titleType"),
                                      F.lit(None).cast("int").alias("decade"), F.lit(2).alias("level"),
                                      "n_titles", "avg_rating")
    return lvl0.unionByName(lvl1).unionByName(lvl2)


def rating_histogram(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    t = titles(catalog).join(title_ratings(ratings), "tconst")
    r = F.col("rating")
    bucket = F.when((r >= 1.0) & (r <= 10.0), F.floor(r).cast("int"))
    return t.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n_titles"))


def genre_pairs(catalog: DataFrame) -> DataFrame:
    """Titles per unordered pair of genres that occur together on one title.

    Titles are first counted per distinct genre set; pairs are then listed once per set,
    not once per title, so the work of listing pairs depends on the number of genre
    combinations in use, not on the number of titles.
    """
    sets = title_genres(catalog).groupBy("tconst").agg(F.array_sort(F.collect_set("genre")).alias("gs"))
    per_set = sets.where(F.size("gs") >= 2).groupBy("gs").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_set.select("n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("gs") - 2),
        lambda i: F.transform(F.slice("gs", i + 2, F.size("gs")),
                              lambda x: F.struct(F.get("gs", i).alias("genre_a"), x.alias("genre_b"))),
    ))).alias("p"))
    return pairs.groupBy("p.genre_a", "p.genre_b").agg(F.sum("n").cast("long").alias("n_titles"))


def top_genres_per_decade(catalog: DataFrame, k: int = 3) -> DataFrame:
    counts = title_decades(catalog).join(title_genres(catalog), "tconst").groupBy("decade", "genre").agg(
        F.count(F.lit(1)).alias("n_titles"))
    w = Window.partitionBy("decade").orderBy(F.col("n_titles").desc(), F.col("genre").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "decade", F.col("rank").cast("int"), "genre", "n_titles")


def title_rank_in_genre(catalog: DataFrame, ratings: DataFrame, min_votes: int = 100, k: int = 20) -> DataFrame:
    eligible = title_ratings(ratings).where(F.col("rating").isNotNull() & (F.col("votes") >= min_votes))
    t = title_genres(catalog).join(eligible, "tconst")
    w = Window.partitionBy("genre").orderBy(F.col("rating").desc())
    return t.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select(
        "genre", F.col("rank").cast("int"), "tconst", F.col("rating").alias("averageRating"),
        F.col("votes").alias("numVotes"))


def votes_by_start_year(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    years = keyed(catalog).select("tconst", parse_year("startYear").alias("start_year")).where(
        F.col("start_year").isNotNull()).distinct()
    t = years.join(title_ratings(ratings), "tconst", "left")
    return t.groupBy("start_year").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("avg_rating"),
        F.coalesce(F.sum(F.col("votes").cast("long")), F.lit(0)).cast("long").alias("total_votes"),
    )


def runtime_values(catalog: DataFrame) -> DataFrame:
    """Positive runtimes, one per row with a title type."""
    return catalog.where(F.col("titleType").isNotNull()).select(
        "titleType", parse_runtime("runtimeMinutes").alias("runtime")).where(F.col("runtime").isNotNull())


def exact_percentiles(values: DataFrame, group: str, value: str, fractions: dict) -> DataFrame:
    """Exact percentiles: the value at position ceil(q*n) of each group's sorted values.

    Values are first counted per distinct (group, value), then a running count over the
    distinct values finds each position. No task ever holds a whole group's rows, only
    its distinct values.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    cum = counts.select(
        group, value, F.sum("_c").over(w).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(group)).alias("n"),
    )
    aggs = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("n") * q), F.col(value))).alias(name)
            for name, q in fractions.items()]
    return cum.groupBy(group).agg(F.first("n").alias("n"), *aggs)


def runtime_percentiles_by_type(catalog: DataFrame) -> DataFrame:
    p = exact_percentiles(runtime_values(catalog), "titleType", "runtime", {"p50": 0.5, "p90": 0.9})
    return p.select("titleType", F.col("n").cast("long"), F.col("p50").cast("int"), F.col("p90").cast("int"))


def approx_runtime_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile runtime per type from a mergeable sketch."""
    q = F.percentile_approx("runtime", [0.5, 0.9, 0.99], accuracy)
    return runtime_values(catalog).groupBy("titleType").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "titleType", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def approx_rating_quantiles_by_genre(catalog: DataFrame, ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    t = title_genres(catalog).join(title_ratings(ratings).where(F.col("rating").isNotNull()), "tconst")
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return t.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "genre", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
