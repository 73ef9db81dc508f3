"""Removes passages that repeat within or across documents, by hashing runs of sentences."""

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstream.llm.texts import mix, struct_of

# A sentence ends after closing punctuation or a line break, with the white space that follows.
_SENTENCE = re.compile(r"[^.!?\n]*+[.!?\n]+\s*|[^.!?\n]+")
# A sentence of more words than _LONG is cut after every _PIECE words.
_LONG, _PIECE = 50, 25
_WORDS = re.compile(rf"\s*+(?:\S++\s*+){{1,{_PIECE}}}+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def sentences(text: str) -> list:
    """The text cut into sentences, and very long ones into pieces; joined, they give the text back."""
    out = []
    for m in _SENTENCE.finditer(text):
        sentence = m.group()
        # So few characters can't hold more words.
        if len(sentence) > 2 * _LONG and len(sentence.split()) > _LONG:
            out += _WORDS.findall(sentence)
        else:
            out.append(sentence)
    return out


def sentence_runs(text: str, least_sentences: int, least_words: int):
    """(hashes, first, end) of the runs that start at each sentence and that end with each.

    A run is as short as it can be with ``least_sentences`` sentences and ``least_words`` words, so
    the same passage gives the same runs wherever it stands. Runs from both sides reach each of its
    sentences without text before or behind it. White space around sentences is ignored.
    """
    parts = sentences(text)
    words = np.cumsum([0, *(len(p.split()) for p in parts)])
    hashes = np.array([xxhash.xxh3_64_intdigest(p.strip()) for p in parts], np.uint64)
    place = np.arange(len(parts))
    end = np.maximum(np.searchsorted(words, words[:-1] + least_words), place + least_sentences)
    first = np.minimum(np.searchsorted(words, words[1:] - least_words, side="right") - 1, place + 1 - least_sentences)
    forward, backward = end <= len(parts), first >= 0
    spans = np.unique(np.concatenate([(place[forward] << 32) | end[forward], (first[backward] << 32) | (place[backward] + 1)]))
    first, end = spans >> 32, spans & 0xFFFFFFFF
    if not len(first):
        return np.zeros(0, np.uint64), first, end
    # A run's hash is a polynomial over its sentences: a difference of suffix sums.
    out = np.zeros(len(first), np.uint64)
    longest = int((end - first).max())
    for i in range(longest):
        inside = first + i < end
        out[inside] = mix(out[inside] * _FACTOR + hashes[first[inside] + i])
    return out, first, end


def remove_repeated_spans(docs: DataFrame, id: str = "doc_id", text: str = "text",
                          least_sentences: int = 2, least_words: int = 15) -> DataFrame:
    """Each row with its text freed of sentences that lie in a repeated run.

    Of equal runs, the one in the row with the smallest id (then hash, then place) stays; sentences
    that any other one covers go. Returns ``document`` (a struct of the other input columns), clean_text,
    n_sentences and n_removed. Rows equal in id and text are one text and get the same result.
    ``id`` is a whole number; a null id comes first. A null text stays null.

    All but the first of equal runs in an Arrow batch are marked on the spot and no longer compared,
    so a passage that very many documents share costs a few compared rows per batch.
    """
    def runs(batches):
        for batch in batches:
            found = [sentence_runs(t or "", least_sentences, least_words) for t in batch.column("text").to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(h) for h, _, _ in found])
            if not len(row):
                continue
            run, first, end = (np.concatenate(x) for x in zip(*found))
            ids, keys = (batch.column(c).to_numpy()[row] for c in ("id", "key"))
            span = (first << 32) | end
            order = np.lexsort((span, keys, ids, run))
            run, ids, keys, span = run[order], ids[order], keys[order], span[order]
            new = np.concatenate([[True], run[1:] != run[:-1]])
            lead = np.maximum.accumulate(np.where(new, np.arange(len(run)), 0))
            again = (keys != keys[lead]) | (span != span[lead])
            # A marked run gets a key of its own, so that marked runs don't meet in one task.
            run = np.where(again, mix(keys.view(np.uint64) ^ mix(span.view(np.uint64))), run)
            yield pa.RecordBatch.from_pydict({
                "run": run.view(np.int64), "id": ids, "key": keys, "span": np.where(again, ~span, span)})

    # The row's identity: one value for equal id and text.
    key = F.xxhash64(id, text)
    texts = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63))).alias("id"), key.alias("key"),
                        F.col(text).alias("text"))
    compared = texts.mapInArrow(runs, "run long, id long, key long, span long")
    earliest = F.min(F.struct("id", "key", "span")).over(Window.partitionBy("run"))
    repeated = compared.withColumn("earliest", earliest).where(
        (F.col("span") < 0) | (F.col("earliest.key") != F.col("key")) | (F.col("earliest.span") != F.col("span")))
    spans = repeated.groupBy("key").agg(F.collect_set(
        F.when(F.col("span") < 0, F.bitwise_not("span")).otherwise(F.col("span"))).alias("spans"))

    def clean(batches):
        for batch in batches:
            texts, n_all, n_gone = [], [], []
            for value, found in zip(batch.column("text"), batch.column("spans")):
                value, found = value.as_py(), found.as_py()
                parts = sentences(value or "")
                gone = np.zeros(len(parts), bool)
                for span in found or ():
                    gone[span >> 32:span & 0xFFFFFFFF] = True
                texts.append("".join(p for p, g in zip(parts, gone) if not g) if found else value)
                n_all.append(len(parts))
                n_gone.append(int(gone.sum()))
            yield pa.RecordBatch.from_pydict({
                "document": batch.column("document"), "clean_text": pa.array(texts, pa.string()),
                "n_sentences": pa.array(n_all, pa.int64()), "n_removed": pa.array(n_gone, pa.int64())})

    rows = docs.select(struct_of(docs, [c for c in docs.columns if c != text]).alias("document"),
                       key.alias("key"), F.col(text).alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    return rows.join(spans, "key", "left").select("document", "text", "spans").mapInArrow(
        clean, f"document {kind}, clean_text string, n_sentences long, n_removed long")
