"""Titles compared and found by their words and characters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.text import normalised_text
from reelstream.session import written


def typo_pairs(catalog: DataFrame) -> DataFrame:
    """Pairs of title texts that differ by one inserted, deleted or replaced character, numbers aside.

    Each text is hashed once without each of its characters. Two texts of equal length differ in one
    character exactly if they agree after losing the one at the same place; a text that agrees with
    another one's rest is one character shorter. So pairs meet by equal hashes, never by comparing all
    texts, and every meeting is a pair of the result. Characters that are numbers aren't taken out,
    which also keeps the many numbered sequels apart.
    """
    titles = catalog.where(F.col("tconst").isNotNull()).select("tconst", "primaryTitle").distinct()
    texts = written(titles.select("tconst", normalised_text("primaryTitle").alias("title")).where("title != ''").groupBy("title").agg(
        F.count_distinct("tconst").alias("n_titles")).withColumn("id", F.xxhash64("title")), "title-texts")

    def without(i):
        before, after = F.substring(F.col("title"), F.lit(1), i - 1), F.substring(F.col("title"), i + 1, F.lit(1 << 30))
        char = F.substring(F.col("title"), i, F.lit(1))
        # Taking out either of two equal neighbours gives the same rest, so only the first one counts.
        repeats = (i > 1) & (char == F.substring(F.col("title"), F.greatest(i - 1, F.lit(1)), F.lit(1)))
        return F.struct(i.alias("place"), F.xxhash64(F.concat(before, after)).alias("rest"), repeats.alias("repeats"),
                        char.rlike(r"\p{N}").alias("number"))

    places = F.transform(F.sequence(F.lit(1), F.char_length("title")), without)
    rests = texts.select("id", F.inline(places)).where("not number")
    replaced = rests.alias("a").join(rests.alias("b"), ["place", "rest"]).where("a.id < b.id").select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    deleted = rests.where("not repeats").join(texts.select(F.col("id").alias("rest")), "rest").select(
        F.col("rest").alias("a"), F.col("id").alias("b"))

    def side(name):
        return texts.select(F.col("id").alias(name), F.col("title").alias(f"title_{name}"), F.col("n_titles").alias(f"n_titles_{name}"))

    # The edit distance confirms what equal hashes suggest.
    pairs = replaced.unionByName(deleted).join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("title_a", "title_b", 1) == 1)
    first = F.col("title_a") < F.col("title_b")
    return pairs.select(*[F.when(first, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(f"{c}_{x}")
                          for c in ("title", "n_titles") for x, y in (("a", "b"), ("b", "a"))])


def search_index(catalog: DataFrame) -> DataFrame:
    """An inverted index of title words: one row per word and title that has it, with the word's weight.

    Words are runs of letters, marks and numbers of the normalised titles. A word in n of N titles
    weighs ln(N / n).
    """
    names = catalog.where(F.col("tconst").isNotNull()).select("tconst", F.inline(F.array(
        F.struct(F.col("primaryTitle").alias("title"), F.lit(True).alias("in_primary")),
        F.struct(F.col("originalTitle").alias("title"), F.lit(False).alias("in_primary"))))).distinct()
    words = names.select("tconst", "in_primary", F.explode(F.split(normalised_text("title"), r"[^\p{L}\p{M}\p{N}]+")).alias("word"))
    index = written(words.where("word != ''").groupBy("word", "tconst").agg(F.max("in_primary").alias("in_primary")), "title-words")
    n_titles = index.select("tconst").distinct().count()
    frequency = index.groupBy("word").agg(F.count("*").alias("n_titles"))
    return index.join(frequency, "word").select("word", "tconst", "in_primary", "n_titles", F.log(F.lit(n_titles) / F.col("n_titles")).alias("weight"))
