"""Models over title facts, trained and scored with Spark MLlib.

Features are built with DataFrame operators from the per-title tables; training and
scoring are distributed MLlib estimators (no driver-side loops over rows).
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.parse import genre_list, parse_runtime, parse_year
from reelstream.operators.titles import keyed, title_ratings


def title_features(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per title: first type, genre set, start year, runtime, words, rating and votes."""
    per_title = keyed(catalog).groupBy("tconst").agg(
        F.min("titleType").alias("titleType"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.coalesce(genre_list("genres"), F.array()))))).alias(
            "genre_set"),
        F.max(parse_year("startYear")).alias("start_year"),
        F.max(parse_runtime("runtimeMinutes")).alias("runtime"),
        F.min("primaryTitle").alias("primaryTitle"),
    )
    return per_title.join(title_ratings(ratings), "tconst", "left")


def title_clusters(catalog: DataFrame, ratings: DataFrame, k: int = 8, seed: int = 42, max_iter: int = 20) -> DataFrame:
    """k-means over rating, log votes, runtime and start year of all rated titles.

    An unknown value counts as the mean of the known ones, and a feature says that it is unknown.
    """
    t = title_features(catalog, ratings).where(F.col("rating").isNotNull()).withColumn(
        "log_votes", F.log1p(F.greatest(F.col("votes"), F.lit(0))))
    gaps = {"log_votes": "votes_f", "runtime": "runtime_f", "start_year": "year_f"}
    means = t.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in gaps]).first()
    for column, filled in gaps.items():
        t = t.withColumn(filled, F.coalesce(F.col(column).cast("double"), F.lit(means[column]))).withColumn(
            f"has_{filled}", F.col(column).isNotNull().cast("double"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["rating", *gaps.values(), *[f"has_{f}" for f in gaps.values()]], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(t)
    return model.transform(t).select("tconst", F.col("cluster").cast("int"), F.col("rating").alias("averageRating"),
                                     F.col("votes").alias("numVotes"), "runtime", "start_year")


def _split(df: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Deterministic held-out split by a hash of the key (stable across runs and partitions)."""
    bucket = F.abs(F.xxhash64("tconst", F.lit(seed))) % 1000
    return df.withColumn("split", F.when(bucket < int(test_fraction * 1000), "test").otherwise("train"))


def rating_regression(catalog: DataFrame, ratings: DataFrame, seed: int = 42, test_fraction: float = 0.2):
    """Predict a title's rating from type, genres, start year and runtime; score every title.

    Returns (scores, metrics): scores hold every catalog title with its prediction and
    split; metrics hold RMSE on the held-out rated titles and on training titles.
    """
    t = _split(title_features(catalog, ratings), test_fraction, seed).withColumn(
        "type_key", F.coalesce("titleType", F.lit("unknown"))).withColumn(
        "year_f", F.coalesce(F.col("start_year").cast("double"), F.lit(2000.0))).withColumn(
        "runtime_f", F.coalesce(F.col("runtime").cast("double"), F.lit(90.0))).withColumn(
        "has_year", F.col("start_year").isNotNull().cast("double")).withColumn(
        "has_runtime", F.col("runtime").isNotNull().cast("double"))
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="type_key", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_set", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=["type_vec", "genre_vec", "year_f", "runtime_f", "has_year", "has_runtime"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="rating", predictionCol="prediction", regParam=0.1),
    ])
    train = t.where((F.col("split") == "train") & F.col("rating").isNotNull())
    model = pipe.fit(train)
    scored = model.transform(t)
    ev = RegressionEvaluator(labelCol="rating", predictionCol="prediction", metricName="rmse")
    rated = scored.where(F.col("rating").isNotNull())
    metrics = {s: ev.evaluate(rated.where(F.col("split") == s)) for s in ("train", "test")}
    out = scored.select("tconst", "titleType", F.col("rating").alias("averageRating"), "prediction", "split")
    return out, metrics


def genre_classifier(catalog: DataFrame, seed: int = 42, test_fraction: float = 0.2, num_features: int = 1 << 14,
                     reg_param: float = 0.1):
    """Predict a title's first genre from its title words and type; label titles without genres.

    Trained on titles whose genres are known; returns (predictions, metrics) where the
    predictions cover every title, with held-out accuracy in the metrics.
    """
    t = keyed(catalog).groupBy("tconst").agg(
        F.min("titleType").alias("titleType"),
        F.concat_ws(" ", F.collect_set(F.coalesce("primaryTitle", F.lit("")))).alias("words"),
        F.min(F.get(genre_list("genres"), 0)).alias("label_genre"),
    )
    t = _split(t.withColumn("type_key", F.coalesce("titleType", F.lit("unknown"))), test_fraction, seed)
    labelled = t.where(F.col("label_genre").isNotNull())
    indexer = StringIndexer(inputCol="label_genre", outputCol="label", handleInvalid="skip").fit(labelled)
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="words", outputCol="tokens", pattern=r"[^\p{L}\p{M}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        StringIndexer(inputCol="type_key", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["tf", "type_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=reg_param),
    ])
    train = indexer.transform(labelled.where(F.col("split") == "train"))
    model = pipe.fit(train)
    scored = model.transform(t)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=indexer.labels).transform(scored)
    test = indexer.transform(labelled.where(F.col("split") == "test"))
    acc = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy").evaluate(
        model.transform(test))
    out = scored.select("tconst", "titleType", F.col("label_genre").alias("known_genre"), "predicted_genre", "split")
    return out, {"test_accuracy": acc}
