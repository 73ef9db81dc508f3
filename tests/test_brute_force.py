"""Jobs checked against plain-Python versions computed from the same tables."""

import os

import pandas as pd
import pytest

from compare import data_dir
from reelstream.functions.text import normalise
from reelstream.operators.titles import title_ratings
from reelstream.plans import catalog, files


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_title_groups(spark, scale):
    folder = data_dir(scale)
    t = _table(folder, "title_basics")
    groups = {}
    for tconst, title in zip(t.tconst, t.primaryTitle):
        if tconst is None or title is None:
            continue
        key = normalise(title)
        if key:
            groups.setdefault(key, set()).add(tconst)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.norm_title: list(r.tconsts) for r in catalog.same_title_groups(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_title_link_components(spark, scale):
    folder = data_dir(scale)
    t = _table(folder, "title_basics")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tconst, a, b in zip(t.tconst, t.primaryTitle, t.originalTitle):
        if tconst is None:
            continue
        find(("t", tconst))
        for text in (a, b):
            key = normalise(text) if text is not None else None
            if key:
                ra, rb = find(("t", tconst)), find(("x", key))
                if ra != rb:
                    parent[ra] = rb
    members = {}
    for node in list(parent):
        if node[0] == "t":
            members.setdefault(find(node), []).append(node[1])
    want = {}
    for titles in members.values():
        if len(titles) >= 2:
            for x in titles:
                want[x] = (min(titles), len(titles))
    got = {r.tconst: (r.component, r.size) for r in catalog.title_link_components(spark, folder).collect()}
    assert got == want


def test_approx_rating_quantiles_by_genre_rank_error(spark):
    folder = data_dir("sf0.01")
    rows = catalog.approx_rating_quantiles_by_genre(spark, folder).collect()
    baseline = spark.read.parquet(os.path.join(folder, "title_ratings.parquet"))
    ratings = {r.tconst: r.rating for r in title_ratings(baseline).collect() if r.rating is not None}
    t = _table(folder, "title_basics")
    genres = {}
    for tconst, g in zip(t.tconst, t.genres):
        if tconst is None or g is None:
            continue
        for name in g.split(","):
            if name and name != "\\N" and tconst in ratings:
                genres.setdefault(name, set()).add(tconst)
    assert {r.genre for r in rows} == set(genres)
    for r in rows:
        values = sorted(ratings[x] for x in genres[r.genre])
        n = len(values)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert any(abs(v - x) < 1e-9 for x in values)
            assert sum(1 for x in values if x <= v + 1e-12) >= (q - 0.01) * n
            assert sum(1 for x in values if x < v - 1e-12) <= (q + 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_tsv_dir_maps(spark, scale):
    folder = data_dir(scale)
    lines = _table(folder, "tsv_lines")
    headers = {p: l.split("\t") for p, n, l in zip(lines.path, lines.line_no, lines.line) if n == 1}
    want = {}
    for p, n, l in zip(lines.path, lines.line_no, lines.line):
        parts = p.split("/")
        if not (p.startswith("/data/incoming/") and len(parts) == 6 and parts[-1].endswith(".tsv")):
            continue
        if n == 1 or l == "" or p not in headers:
            continue
        vals = l.split("\t")
        rec = {}
        for i, h in enumerate(headers[p]):
            if h not in rec:
                v = vals[i] if i < len(vals) else None
                rec[h] = v if v != "" else None
        want[(p, n)] = rec
    got = {(r.source_file, r.line_no): dict(r.record) for r in files.scan_tsv_dir(spark, folder).collect()}
    assert got == want


def test_previous_in_order_across_small_chunks(spark):
    from pyspark.sql import functions as F

    from reelstream.operators.ordering import previous_in_order

    # Made-up events: one hot key with many rows, a small key, ties broken by sequence.
    rows = [("hot", i // 3, i, float(i)) for i in range(200)] + [("cold", 5, 0, 1.0), ("cold", 1, 1, 2.0)]
    df = spark.createDataFrame(rows, "k string, t long, seq long, v double")
    got = previous_in_order(df, "k", ["t", "seq"], "v", F.col("t"), max_rows=7).collect()
    prev = {(r.k, r.seq): r.prev for r in got}
    want = {("hot", i): (float(i - 1) if i else None) for i in range(200)}
    want.update({("cold", 1): None, ("cold", 0): 2.0})
    assert prev == want
