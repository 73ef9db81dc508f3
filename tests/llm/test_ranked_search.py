"""Ranked lexical search against a plain evaluation of its formula."""

import math
import os
import re
from collections import Counter

from reelstream.llm.lexical import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, items, k):
    counts = [(r.doc_id, Counter(terms(r.text))) for r in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank + 1, None if none else i, -s) for rank, (s, none, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def test_search_equals_brute_force(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text")
    # Made-up documents: ties, a repeated row, none and only odd characters, a very long one, one without an id.
    odd = [(9001, "Alpha beta"), (9002, "alpha BETA"), (9002, "alpha BETA"), (9003, None), (9004, ""), (9005, "?! -"),
           (9006, "alpha " * 50_000 + "γάμμα"), (None, "alpha beta")]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).selectExpr("*", "1 as score", "'x' as item_id").persist()
    benchmark = spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet"))
    # Made-up items: repeated terms, an id on two rows, none and unknown words, more than 64 terms.
    more = [(801, "alpha alpha γάμμα"), (802, "beta"), (802, "alpha"), (803, None), (804, "qqqqq"), (None, "alpha"),
            (805, " ".join(r.text or "" for r in docs.limit(3).collect()))]
    items = benchmark.unionByName(spark.createDataFrame(more, benchmark.schema))
    texts = {}
    for r in items.where("item_id is not null").collect():
        texts[r.item_id] = f"{texts.get(r.item_id, '')} {r.text or ''}"
    expected = brute_force(docs.collect(), texts, 10)
    for words in (200_000, 500):  # one pass, several passes
        assert sorted(map(tuple, ranked_search(docs, items, group_words=words).collect()), key=str) == expected
    assert ranked_search(docs.where("false"), items).count() == 0
    assert ranked_search(docs, items.where("false")).count() == 0
