"""The operators applied to whole tables: each function takes a session and the tables' folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.llm import language, toxicity
from reelstream.llm.decontaminate import contamination
from reelstream.llm.html_text import extract_main_text
from reelstream.llm.jaccard import near_duplicates
from reelstream.llm.lexical import ranked_search
from reelstream.llm.licences import known_licences, licence_scan
from reelstream.llm.packing import pack
from reelstream.llm.shards import read_shards, shuffled_shards
from reelstream.llm.spans import remove_repeated_spans
from reelstream.llm.token_counts import token_counts
from reelstream.llm.topk import exact_top_k
from reelstream.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out():
    """A fixed quarter of the documents, which models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def clean_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without sentences that belong to a passage found earlier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).select(
        "document.doc_id", F.col("clean_text").alias("text"), "n_sentences", "n_removed")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    counts = token_counts(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state or consist of, and what they allow."""
    return licence_scan(read_table(spark, folder, "documents"), known_licences(spark)).select(
        "document.doc_id", "licence", "commercial_use", "relicensing", "whole_text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, in whole 64ths."""
    found = exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.withColumn("score", F.col("score").cast("long"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest document that chains of near copies lead to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    packed = pack(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.select("document.doc_id", *packed.columns[1:])


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into eight shards of equal row counts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    shards = read_shards(docs, shuffled_shards(docs, n_shards=8))
    text = F.coalesce("document.text", F.lit(""))
    return shards.select(
        "document.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in windows of 13 words of benchmark items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("document.doc_id", *found.columns[1:])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(~_held_out()))
    return language.identify(docs, model).select("document.doc_id", "language", "score", "accepted").select(
        "doc_id", _held_out().alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from labels of those that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs.where(~_held_out()), read_table(spark, folder, "labels").where(~_held_out()))
    return toxicity.toxicity_scores(docs, model).select("document.doc_id", "score").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by words."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
