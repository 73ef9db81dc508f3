"""The training-data operators against brute force, round trips and held-out rows, odd rows included."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstream.llm import jaccard, language, licences, queries, toxicity
from reelstream.llm.cutting_stock import packing_plan
from reelstream.llm.decontaminate import contamination, words_of
from reelstream.llm.jaccard import near_duplicates
from reelstream.llm.licences import KNOWN, known_licences, licence_scan
from reelstream.llm.packing import length_classes, pack
from reelstream.llm.shards import read_shards, shuffled_shards
from reelstream.llm.spans import remove_repeated_spans, sentences
from reelstream.llm.token_counts import token_counts
from reelstream.llm.topk import exact_top_k

# Made-up texts: null, empty, white space only, special strings, odd white space, a very long one.
ODD_TEXTS = [None, "", "  \n", "a", " a", "a  b", "a   b\n\n c ", "x <|endoftext|> y", "don't ''s  x", "İ ΑΣ ß 中文 \0 a\0b",
             "a  b　c ́d", "word, " * 30_000, "word, " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    """The odd documents and made-up ones, with column names that operators use themselves."""
    real = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD_TEXTS)], real.schema)
    return real.unionByName(odd).withColumn("document", F.lit(1)).withColumn("score", F.lit("x")).persist()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(docs, texts, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))
                   for i, t in texts.items()}
    assert token_counts(empty, path).count() == 0


def test_packing_places_every_id_once(docs, texts, empty):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = pack(docs, path).select("document.doc_id", "start", "length", "ids_crc32", "sequence_id", "offset").toPandas()
    assert set(pieces.doc_id) == set(texts)
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    assert pieces.length.sum() > 0.99 * 2048 * pieces.sequence_id.nunique()
    assert pack(empty, path).count() == 0


def test_packing_plan_meets_the_demand():
    lengths, demand = np.array([3, 5, 7, 10]), np.array([100, 41, 13, 7])
    plan = packing_plan(lengths, demand, 10)
    assert (sum(c * n for c, n in plan) == demand).all()
    assert all(c @ lengths <= 10 for c, _ in plan)
    assert packing_plan([], [], 10) == []


@pytest.mark.parametrize("pieces", [200, 800, 3000, 20_000])
def test_packing_plan_holds_for_any_histogram(pieces):
    classes = length_classes(2048)
    for seed in range(40):
        rng = np.random.default_rng(seed)
        # Made-up lengths: even, skewed, and with many equal ones.
        lengths = [rng.integers(1, 2049, pieces), np.clip(rng.lognormal(5, 1.2, pieces), 1, 2048).astype(int),
                   np.where(rng.random(pieces) < 0.3, 1024, rng.integers(1, 1500, pieces))][seed % 3]
        demand = np.bincount(np.searchsorted(classes, lengths), minlength=len(classes))
        held = np.flatnonzero(demand)
        plan = packing_plan(classes[held], demand[held], 2048)
        assert (sum(c * n for c, n in plan) == demand[held]).all() and all(c @ classes[held] <= 2048 for c, _ in plan)


def test_contamination_equals_brute_force(spark, docs, texts, odd_dir, empty):
    benchmark = spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet"))
    # Made-up items: a short one, one without words, one without an id.
    benchmark = benchmark.unionByName(spark.createDataFrame([(900, "A, b."), (901, "!"), (None, "word")], benchmark.schema))
    windows = {}
    for r in benchmark.where("item_id is not null").collect():
        w = words_of((r.text or "").encode())
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(r.item_id))
    expected = {}
    for i, t in texts.items():
        w, hit, items = words_of((t or "").encode()), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[i] = (len(w), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(w))
    for group_words in (200_000, 400):  # one automaton, several passes
        rows = contamination(docs, benchmark, group_words=group_words).select("document.doc_id", "*").drop("document").collect()
        assert {r[0]: tuple(r[1:]) for r in rows} == expected
    assert contamination(docs, benchmark.where("false")).where("n_hit > 0").count() == 0
    assert contamination(empty, benchmark).count() == 0


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    sets, holders, root = {}, {}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, t in sorted(texts.items()):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
        shared = Counter(j for s in sets[i] for j in holders.get(s, ()))
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
        for j, n in shared.items():
            if 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_pages_of_one_template_are_not_all_compared(spark, monkeypatch):
    # Made-up pages that share 70 % of their words, and near copies of some of them.
    compared = []
    linked = jaccard._linked
    monkeypatch.setattr(jaccard, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    pages = {}
    for n in (200, 400):
        rows = [(i, " ".join(f"w{k}" if k % 100 < 70 else f"own{i}x{k}" for k in range(600))) for i in range(n)]
        rows += [(n + i, rows[i][1] + " more") for i in range(0, n, 10)]
        compared.clear()
        got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert got == {i: i if i < n else i - n for i, _ in rows}
        pages[n] = sum(compared)
    assert pages[400] < 3 * pages[200]


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.1, 8)]) for i in range(300)]
    # Made-up odd rows: ties, a zero vector, and vectors that take no part.
    rows += [(300, rows[7][1]), (301, [0.0] * 8), (302, None), (303, [None] + [0.1] * 7), (304, [float("nan")] * 8), (None, rows[1][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    ids = np.arange(302)
    m = np.floor(64 * np.array([np.float32(v) for _, v in rows[:302]], np.float64))
    expected = []
    for q in range(0, 302, 7):
        s = m @ m[q]
        best = [j for j in np.lexsort((ids, -s)) if j != q][:5]
        expected += [(q, k + 1, j, s[j]) for k, j in enumerate(best)]
    assert sorted(map(tuple, exact_top_k(df, F.col("vec_id") % 7 == 0, 5).collect())) == expected
    assert exact_top_k(df.where("false"), F.col("vec_id") == 0, 5).count() == 0


def test_shards_hold_every_row_once(spark, docs, texts, empty):
    def read(seed):
        rows = spark.read.parquet(shuffled_shards(docs, 8, seed=seed)).select("document.doc_id", "document.text", "shard", "slot").collect()
        return sorted((r.shard, r.slot, r.doc_id, r.text) for r in rows)

    rows = read(1)
    assert {r[2]: r[3] for r in rows} == texts and len(rows) == len(texts)
    sizes = Counter(r[0] for r in rows)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r[1] for r in rows if r[0] == s) == list(range(n)) for s, n in sizes.items())
    assert read(1) == rows and read(2) != rows
    assert read_shards(empty, shuffled_shards(empty, 8)).count() == 0


def test_repeated_passages_stay_once(spark):
    assert all("".join(sentences(t)) == t for t in ODD_TEXTS if t)
    # Made-up passage inside different prose.
    passage = "The old mill stood by the river for years. Nobody knew who had built it there. It burned down one night in May."
    rows = [(1, f"First words here. {passage} An end."), (2, f"Other start now. {passage} Another end."), (3, "Nothing shared at all. Really."),
            (3, "Nothing shared at all. Really."), (4, None), (None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.document.doc_id or 0, r.clean_text, r.n_removed) for r in remove_repeated_spans(df).collect()), key=str)
    assert got == sorted([(1, rows[0][1], 0), (2, "Other start now. Another end.", 3), (3, rows[2][1], 0), (3, rows[2][1], 0),
                          (4, None, 0), (0, "", 0)], key=str)
    assert remove_repeated_spans(df.where("false")).count() == 0


def test_repeated_passages_go_to_their_last_sentence(spark):
    # Made-up passages: one that ends in short sentences, and one that is a single sentence of 60 words.
    short = "The old mill stood by the river for very many years before anyone came. It burned down. Nobody cared."
    long = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(i, f"Start {i} is here. {passage} End {i} of all this.") for i, passage in enumerate((short, short, long, long))]
    got = {r.document.doc_id: r.clean_text for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1], 1: "Start 1 is here. End 1 of all this.", 2: rows[2][1], 3: "Start 3 is here. End 3 of all this."}


def test_licences_are_found_in_their_variants(spark):
    # Made-up documents around licence texts.
    mit = KNOWN[0][3][3].replace("<year> <holder>", "2020 A. Uthor").replace("Permission is", "PERMISSION  is")
    rows = [(1, mit), (2, "Some prose.\nThis work is licenced under the GNU General Public License, version 3"),
            (3, "I like the MIT License."), (4, None), (5, "")]
    found = licence_scan(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark)).collect()
    assert sorted((r.document.doc_id, r.licence, r.whole_text) for r in found) == [(1, "MIT", True), (2, "GPL-3.0", False)]


def test_full_licences_are_found_alone_and_above_other_text(spark):
    # Made-up documents around licence texts.
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    full = {name: open(os.path.join(folder, f"{file}.txt"), encoding="utf-8").read() for name, file in licences.FULL_TEXTS.items()}
    mit = KNOWN[0][3][3].replace("<year> <holder>", "2020 A. Uthor. All rights reserved.")
    bsd = full["BSD-3-Clause"].replace("the University", "Some\nCompany").replace("THE REGENTS", "SOME COMPANY")
    rows = [*full.items(), ("mit", f"{mit}\n\nimport os\n"), ("bsd", f"A title\n\n{bsd}\n\nMore text."),
            ("reserved", "Some prose.\nAll rights reserved.\nMore."), ("prose", "He said all rights reserved to him were gone.")]
    found = licence_scan(spark.createDataFrame(rows, "doc_id string, text string"), known_licences(spark)).collect()
    assert sorted((r.document.doc_id, r.licence, r.whole_text) for r in found) == sorted([
        *((name, name, True) for name in full), ("mit", "MIT", False), ("bsd", "BSD-3-Clause", False),
        ("reserved", "All rights reserved", False)])
    assert all(re.search(licences.CUE, r.canonical) for r in known_licences(spark).collect())


def test_licence_digests_ignore_long_holders_and_repeated_rows(spark):
    # Made-up documents: a holder's very long name, twice the same row, odd texts, and columns with clashing names.
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    bsd = open(os.path.join(folder, "BSD-3-Clause.txt"), encoding="utf-8").read()
    long = bsd.replace("the University", "the Society of Friends of Very Long Names " * 20)
    rows = [(1, long, "x"), (1, long, "x"), (2, None, None), (3, "", "y"), (4, "license " * 50_000, "z"),
            (5, "Provided by one.\n\nAll is as is.\nLicensed under CC0 1.0.", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    found = licence_scan(df, known_licences(spark), carry=("doc_id", "digest")).collect()
    assert sorted((r.document.doc_id, r.document.digest, r.licence, r.whole_text) for r in found) == [
        (1, "x", "BSD-3-Clause", True), (5, None, "CC0-1.0", False)]
    assert licence_scan(df.limit(0), known_licences(spark)).count() == 0


def test_every_language_with_labels_has_a_toxicity_threshold(spark):
    # Made-up texts in two languages; one in five is toxic. Few of them are fitted on.
    words = {"en": "the house and the garden of my friend were green", "es": "la casa y el jardín de mi amigo eran verdes"}
    rows = [(i, f"{words[lang]} {i} {'badword' if i % 5 == 0 else 'flower'}", lang, int(i % 5 == 0))
            for i in range(400) for lang in [("en", "es")[i // 5 % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(df.drop("toxic"), df.select("doc_id", "toxic"), sample_rows=100)
    assert set(model.thresholds) == {None, "en", "es"}
