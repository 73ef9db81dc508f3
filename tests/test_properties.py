"""Properties of packing and ingest, and plan checks on the main jobs."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import data_dir
from reelstream.operators.delimited import pack_envelopes
from reelstream.plans import files as file_jobs
from reelstream.plans import catalog, serving, topics


def _lines(spark, files):
    rows = []
    for f, (n, blanks) in enumerate(files):
        path = f"/data/incoming/b1/d{f:02d}/title.ratings.tsv"
        rows.append((path, 1, "tconst\taverageRating\tnumVotes"))
        body = [f"tt{f:02d}{i:05d}\t7.0\t{i}" for i in range(n)]
        for b in sorted(blanks):
            body.insert(min(b, len(body)), "")
        rows += [(path, i + 2, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "path string, line_no long, line string")


@settings(max_examples=8, deadline=None)
@given(files=st.lists(st.tuples(st.integers(0, 40), st.lists(st.integers(0, 40), max_size=3)), min_size=1,
                      max_size=3),
       size=st.integers(1, 7))
def test_packing_is_exact(spark, files, size):
    env = pack_envelopes(_lines(spark, files), size=size).collect()
    for f, (n, _) in enumerate(files):
        mine = sorted((e for e in env if f"/d{f:02d}/" in e.source_file), key=lambda e: e.envelope_no)
        assert len(mine) == math.ceil(n / size)
        assert [e.envelope_no for e in mine] == list(range(len(mine)))
        assert sum(e.batch_size for e in mine) == n
        assert all(e.batch_size == size for e in mine[:-1])
        assert all(a.last_line < b.first_line for a, b in zip(mine, mine[1:]))


def test_ingest_loads_only_missing_names_and_is_idempotent(spark, tmp_path):
    import datetime

    # Made-up listing: a and b locally, a different file named a already landed.
    t = datetime.datetime(2026, 11, 20)
    listing = spark.createDataFrame([
        ("/data/incoming/b1/d01/a.tsv", "local", "/data/incoming/b1/d01", "a.tsv", 10, t, False),
        ("/data/incoming/b1/d01/b.tsv", "local", "/data/incoming/b1/d01", "b.tsv", 10, t, False),
        ("/warehouse/landing/b1/d01/a.tsv", "remote", "/warehouse/landing/b1/d01", "a.tsv", 99, t, False),
    ], "path string, side string, dir string, file_name string, length long, modified timestamp, is_dir boolean")
    lines = spark.createDataFrame([
        ("/data/incoming/b1/d01/a.tsv", 1, "x"), ("/data/incoming/b1/d01/b.tsv", 1, "h"),
        ("/data/incoming/b1/d01/b.tsv", 2, ""), ("/data/incoming/b1/d01/b.tsv", 3, "r"),
    ], "path string, line_no long, line string")
    target = str(tmp_path / "landing")
    assert file_jobs.ingest_into(spark, listing, lines, target) == 1
    assert file_jobs.ingest_into(spark, listing, lines, target) == 0
    got = sorted((r.file_name, r.line_no, r.line) for r in spark.read.parquet(target).collect())
    assert got == [("b.tsv", 1, "h"), ("b.tsv", 2, ""), ("b.tsv", 3, "r")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_jobs_run_without_python_in_the_plan(spark):
    folder = data_dir("sf0.01")
    for job in (serving.decode_updates, serving.resolve_updates, serving.snapshot_after_backlog,
                catalog.ratings_by_genre, catalog.catalog_profile, topics.route_key, file_jobs.publish_files,
                file_jobs.pack_envelopes):
        plan = _plan(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_envelope_numbering_never_windows_a_whole_file(spark):
    plan = _plan(file_jobs.pack_envelopes(spark, data_dir("sf0.01")))
    windows = [line for line in plan.splitlines() if "Window [" in line and "row_number()" in line]
    assert windows
    assert all("_chunk" in line for line in windows)
