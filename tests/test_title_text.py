"""Typing errors and search words of titles against plain evaluations."""

import math
import os
import unicodedata
from collections import defaultdict

import pytest

from reelstream.operators.title_text import search_index, typo_pairs


@pytest.fixture(scope="module")
def titles(spark, odd_dir):
    """The odd catalog with made-up titles: single characters, repeats, accents, numbers, words that share letters."""
    real = spark.read.parquet(os.path.join(odd_dir, "title_basics.parquet")).select("tconst", "primaryTitle", "originalTitle")
    made_up = ["a", "b", "B ", "1", "ab", "aab", "aabb", "Café", "Cafe\u0301", "Cafe", "Part 1", "Part 2", "Part x", "", None, "ba", "𝒳y", "zy", "x" * 400, "x" * 401]
    rows = [(f"m{i}", t, "Other - wörds\u0301 x_y ½ a") for i, t in enumerate(made_up)] + [("m0", "c", None), (None, "bb", "bb"), ("m1", "b", None)]
    return real.unionByName(spark.createDataFrame(rows, real.schema)).persist()


def folded(text):
    return unicodedata.normalize("NFKC", text).casefold()


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character that isn't a number turns a into b."""
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    changed = a[i:i + (len(a) >= len(b))] + b[i:i + (len(b) >= len(a))]
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):] and not any(unicodedata.category(c).startswith("N") for c in changed)


def test_typo_pairs_equal_brute_force(titles):
    keys = defaultdict(set)
    for r in titles.where("tconst is not null and primaryTitle is not null").collect():
        keys[" ".join(folded(r.primaryTitle).split())].add(r.tconst)
    keys.pop("", None)
    texts, by_length = sorted(keys, key=lambda t: t.encode()), defaultdict(list)
    for t in texts:
        by_length[len(t)].append(t)
    expected = [(a, b, len(keys[a]), len(keys[b])) for a in texts for n in (-1, 0, 1) for b in by_length[len(a) + n]
                if a.encode() < b.encode() and one_apart(a, b)]
    assert sorted(map(tuple, typo_pairs(titles).collect())) == sorted(expected)
    assert typo_pairs(titles.where("false")).count() == 0


def test_search_index_equals_brute_force(titles):
    words = defaultdict(dict)
    for r in titles.where("tconst is not null").collect():
        for text, primary in ((r.primaryTitle, True), (r.originalTitle, False)):
            split = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in folded(text or ""))
            for word in split.split(" "):
                if word:
                    words[word][r.tconst] = words[word].get(r.tconst, False) or primary
    n = len({t for held in words.values() for t in held})
    got = {(r.word, r.tconst): (r.in_primary, r.n_titles, round(r.weight, 9)) for r in search_index(titles).collect()}
    assert got == {(w, t): (p, len(held), round(math.log(n / len(held)), 9)) for w, held in words.items() for t, p in held.items()}
