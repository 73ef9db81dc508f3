"""Model jobs over the catalog and baseline."""

from pyspark.sql import DataFrame, SparkSession

from reelstream.operators import models
from reelstream.sources.tables import read_table


def title_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Rated titles clustered by rating, votes, runtime and start year with k-means."""
    return models.title_clusters(read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_ratings"))


def rating_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog title scored by a rating regression trained on rated titles."""
    scores, _ = models.rating_regression(read_table(spark, folder, "title_basics"),
                                         read_table(spark, folder, "title_ratings"))
    return scores


def genre_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Every title with a genre predicted from its title words and type."""
    predictions, _ = models.genre_classifier(read_table(spark, folder, "title_basics"))
    return predictions
