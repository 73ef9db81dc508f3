"""Ranked lexical search for many queries at once, by masks of matched terms.

Documents are first reduced to their counts of query terms. A task then takes them in blocks. For
each query it sets one bit per matched term, so that documents with the same set of matched terms form
a group. The best score that a group can reach follows from its mask alone; groups are evaluated from
the best bound down, until no bound can beat the query's k-th best score.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstream.llm.texts import ALPHANUMERIC, blocks, kept

_NO_ID = np.iinfo(np.int64).max


def query_groups(items: DataFrame, id: str, text: str, words: int):
    """Reads the queries row by row into groups of about ``words`` words: {id: Counter of terms}."""
    group, size = {}, 0
    rows = items.where(F.col(id).isNotNull()).select(F.col(id).cast("long"), F.col(text).cast("binary"))
    for item, value in rows.orderBy(id).toLocalIterator():
        if size >= words and item not in group:
            yield group
            group, size = {}, 0
        terms = bytes(value or b"").translate(ALPHANUMERIC).split()
        group.setdefault(item, Counter()).update(terms)
        size += len(terms)
    if group:
        yield group


def _postings(docs: DataFrame, id: str, text: str, terms: dict) -> DataFrame:
    """Every document's length in terms, and the query terms in it with their counts."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        number = sent.value
        for batch in batches:
            lengths, found, times = [], [], []
            for value in batch.column("text"):
                n, counts = 0, Counter()
                for block in blocks((value.as_py() or b"").translate(ALPHANUMERIC)):
                    words = block.split()
                    n += len(words)
                    counts.update(filter(number.__contains__, words))
                lengths.append(n)
                found.append([number[w] for w in counts])
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_terms": pa.array(lengths, pa.int64()),
                "terms": pa.array(found, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int64()))})

    return docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, times array<long>")


class _Query:
    """A query's distinct terms with their weights, and its best documents so far."""

    def __init__(self, terms, weights, k):
        self.terms, self.weights, self.k = terms, weights, k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a document has to reach."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def offer(self, scores, ids) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        best = np.lexsort((ids, -scores))[:self.k]
        best = best[scores[best] > 0]
        self.scores, self.ids = scores[best], ids[best]


class _Block:
    """Postings of some documents, by document and by term, with the score share of each."""

    def __init__(self, batch: pa.RecordBatch, mean_parts, n_terms: int):
        documents, total = mean_parts
        lists = batch.column("terms")
        self.ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        self.first = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
        self.term = lists.flatten().to_numpy(zero_copy_only=False)
        times = batch.column("times").flatten().to_numpy(zero_copy_only=False)
        length = 25 + 75 * batch.column("n_terms").to_numpy(zero_copy_only=False) * documents // max(1, total)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        self.share = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
        order = np.argsort(self.term, kind="stable")
        self.by_term = doc[order]
        self.term_first = np.searchsorted(self.term[order], np.arange(n_terms + 1))
        self.best = np.zeros(n_terms, np.int64)
        np.maximum.at(self.best, self.term, self.share)
        self.weight = np.zeros(n_terms, np.int64)

    def search(self, query: _Query, together: int = 256) -> None:
        bounds = query.weights * self.best[query.terms]
        if bounds.sum() < query.least():
            return
        masks = np.zeros((len(self.ids), (len(query.terms) + 63) // 64), np.uint64)
        for i, t in enumerate(query.terms):
            masks[self.by_term[self.term_first[t]:self.term_first[t + 1]], i // 64] |= np.uint64(1 << i % 64)
        order = np.lexsort(masks.T)
        masks = masks[order]
        starts = np.flatnonzero(np.concatenate([[True], (masks[1:] != masks[:-1]).any(axis=1)]))
        bits = np.unpackbits(masks[starts].view(np.uint8), axis=1, bitorder="little")[:, :len(query.terms)]
        bound = bits.astype(np.int64) @ bounds
        ends = np.append(starts[1:], len(order))
        self.weight[query.terms] = query.weights
        ranked = np.argsort(-bound, kind="stable")
        done = 0
        # Groups that could still reach the k-th best score, an equal one included, from the best bound down.
        while done < len(ranked) and bound[ranked[done]] >= query.least():
            size, group = 0, []
            while done < len(ranked) and size < together and bound[ranked[done]] >= query.least():
                g = ranked[done]
                group.append(order[starts[g]:ends[g]])
                size += len(group[-1])
                done += 1
            docs = np.concatenate(group)
            query.offer(self._scores(docs), self.ids[docs])
        self.weight[query.terms] = 0

    def _scores(self, docs):
        lengths = self.first[docs + 1] - self.first[docs]
        ends = np.cumsum(lengths)
        postings = np.repeat(self.first[docs] - ends + lengths, lengths) + np.arange(ends[-1])
        sums = np.concatenate([[0], np.cumsum(self.weight[self.term[postings]] * self.share[postings])])
        return sums[ends] - sums[ends - lengths]


def _search(docs, group, id, text, item_id, k):
    spark = docs.sparkSession
    terms = {t: i for i, t in enumerate(sorted(set().union(*group.values())))}
    postings = kept(_postings(docs, id, text, terms), "postings")
    documents, total = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.full(len(terms), math.floor(1000 * math.log(2 * documents + 2)), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    queries = {item: (np.array([terms[t] for t in counts], np.int64), np.array([counts[t] for t in counts], np.int64))
               for item, counts in group.items() if counts}
    sent = spark.sparkContext.broadcast((queries, weights))

    def rank(batches):
        queries, weights = sent.value
        found = {item: _Query(t, times * weights[t], k) for item, (t, times) in queries.items()}
        for batch in batches:
            if len(batch):
                block = _Block(batch, (documents, total), len(weights))
                for query in found.values():
                    block.search(query)
        for item, query in found.items():
            ids = pa.array(query.ids, mask=query.ids == _NO_ID)
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(ids), pa.int64()), "doc_id": ids, "score": query.scores})

    return postings.mapInArrow(rank, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", group_words: int = 200_000) -> DataFrame:
    """The ``k`` best documents for each item, by a whole-number form of the BM25 formula.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased. A term in df of
    N documents weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A document with n terms, and tf
    occurrences of the term, adds w * (10^9 tf div (1000 tf + 8m)) for each time the item holds the term,
    with m = 25 + 75nN div (all terms of all documents).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0 only; equal scores rank by
    doc_id, documents without an id last. Items with the same id are one item, and items without an id
    or terms have no rows, nor has an empty table. Null and empty texts have no terms and don't count
    as documents; repeated rows are documents of their own. Whole texts are counted, however long.

    About ``group_words`` words of items are sent to each worker at a time; more items take several passes.
    """
    found = None
    for group in query_groups(items, item_id, item_text, group_words):
        part = _search(docs, group, id, text, item_id, k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
