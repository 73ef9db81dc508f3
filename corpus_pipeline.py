"""From raw documents to packed training sequences, one written stage after another."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.llm import toxicity
from reelstream.llm.decontaminate import contamination
from reelstream.llm.jaccard import near_duplicates
from reelstream.llm.packing import pack
from reelstream.llm.spans import remove_repeated_spans
from reelstream.llm.texts import kept
from reelstream.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, doesn't reject.

    Null and empty texts have no toxic words and stay, repeated rows stay or go together, and without any labels all stay.
    """
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    scored = toxicity.toxicity_scores(docs, model, carry=docs.columns)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Others all stay.

    Near copies share at least four fifths of their runs of 5 words. Exact repeats of a row go too. Null and
    empty texts are no copies of each other, and an empty table stays empty.
    """
    found = near_duplicates(docs.select("doc_id", "text"), words=5, percent=80)
    copies = found.where("component_id != doc_id").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Only rows whose id repeats can be exact repeats of the row that stays.
    repeated = left.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    again = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(again.select(left.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that stand in an earlier one; n_chars follows the text.

    Null and empty texts stay as they are; a text that is cut whole becomes empty.
    """
    cleaned = remove_repeated_spans(docs)
    length = F.when(F.col("n_removed") > 0, F.length("clean_text")).otherwise(F.col("document.n_chars"))
    changed = {"text": F.col("clean_text"), "n_chars": length.cast(docs.schema["n_chars"].dataType)}
    return cleaned.select([changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't consist of benchmark text to a twentieth or more.

    Null and empty texts stay; repeated rows are judged alike.
    """
    found = contamination(docs, read_table(spark, folder, "benchmark"), carry=docs.columns)
    return found.where("not contaminated").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens.

    A null or empty text is its end token alone; repeated rows are packed as often as they occur.
    """
    packed = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("document.doc_id", *packed.columns[1:])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents; each one's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
