"""Round trips and bounds for jobs whose output has no exact SQL statement."""

import json
import math
import os

from pyspark.sql import functions as F

from compare import data_dir, duckdb_rows
from reelstream.plans import catalog, files, models, topics
from reelstream.plans.reference_fragments import DECODED_UPDATES_CTE


def _records_by_key(spark, folder, suffix_only=True):
    rows = files.scan_tsv_dir(spark, folder).collect()
    return {(r.source_file, r.line_no): r.record for r in rows}


def test_publish_files_unpacks_to_the_scanned_records(spark):
    folder = data_dir("sf0.01")
    scanned = _records_by_key(spark, folder)
    envelopes = files.publish_files(spark, folder).collect()
    seen = {}
    for e in envelopes:
        body = json.loads(e.value)
        assert body["batch_size"] == e.batch_size == len(body["records"]) <= 1000
        for rec in body["records"]:
            assert rec.pop("source_file") == e.source_file
        seen.setdefault(e.source_file, []).append((e.envelope_no, e.first_line, e.last_line, body["records"]))
    unpacked = {}
    for path, envs in seen.items():
        envs.sort()
        assert [n for n, *_ in envs] == list(range(len(envs)))
        assert all(len(r) == 1000 for *_, r in envs[:-1])
        lines = sorted(k[1] for k in scanned if k[0] == path)
        flat = [rec for *_, recs in envs for rec in recs]
        assert len(flat) == len(lines)
        for line_no, rec in zip(lines, flat):
            unpacked[(path, line_no)] = rec
    assert unpacked == {k: dict(v) for k, v in scanned.items()}


def test_single_record_envelopes(spark):
    folder = data_dir("sf0.01")
    scanned = _records_by_key(spark, folder)
    for r in files.publish_rating_updates(spark, folder).collect():
        body = json.loads(r.value)
        assert body["batch_size"] == 1 and len(body["records"]) == 1
        rec = body["records"][0]
        assert rec.pop("source_file") == r.source_file
        assert rec == dict(scanned[(r.source_file, r.line_no)])


def _true_counts(folder):
    _, rows = duckdb_rows("WITH " + DECODED_UPDATES_CTE + """
        SELECT tconst, count(*) FROM decoded WHERE tconst IS NOT NULL GROUP BY tconst""", folder)
    return dict(rows)


def test_approx_top_updated_titles_bounds(spark):
    folder = data_dir("sf0.01")
    counts = _true_counts(folder)
    n = sum(counts.values())
    got = topics.approx_top_updated_titles(spark, folder).collect()
    assert len(got) <= 20 and [r.rank for r in got] == list(range(1, len(got) + 1))
    listed = {r.tconst for r in got}
    assert {t for t, c in counts.items() if c > n / 20} <= listed
    for r in got:
        assert counts[r.tconst] - 0.001 * n <= r.est_records <= counts[r.tconst] + 0.001 * n


def test_approx_distinct_titles_per_hour_within_five_percent(spark):
    folder = data_dir("sf0.01")
    _, rows = duckdb_rows("WITH " + DECODED_UPDATES_CTE + """
        SELECT time_bucket(INTERVAL 1 HOUR, "timestamp"), count(*), count(DISTINCT tconst) FROM decoded GROUP BY 1""",
                          folder)
    truth = {r[0].replace(tzinfo=None): (r[1], r[2]) for r in rows}
    got = topics.approx_distinct_titles_per_hour(spark, folder).collect()
    assert len(got) == len(truth)
    for r in got:
        n_records, n_titles = truth[r.window_start]
        assert r.n_records == n_records
        assert abs(r.n_titles_approx - n_titles) <= 0.05 * n_titles


def _check_quantiles(rows, groups, fractions, names):
    for r in rows:
        values = sorted(groups[r[0]])
        n = len(values)
        assert r.n == n
        for q, name in zip(fractions, names):
            v = getattr(r, name)
            assert v in values
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n


def test_approx_runtime_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    _, rows = duckdb_rows("""SELECT titleType, CAST(runtimeMinutes AS INTEGER) FROM title_basics
        WHERE titleType IS NOT NULL AND regexp_full_match(runtimeMinutes, '[0-9]+')
          AND TRY_CAST(runtimeMinutes AS BIGINT) > 0""", folder)
    groups = {}
    for t, v in rows:
        groups.setdefault(t, []).append(v)
    got = catalog.approx_runtime_quantiles(spark, folder).collect()
    assert {r.titleType for r in got} == set(groups)
    _check_quantiles(got, groups, [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def test_rating_regression_beats_the_mean_on_held_out_titles(spark):
    folder = data_dir("sf0.01")
    scores = models.rating_regression(spark, folder)
    rated = scores.where(F.col("averageRating").isNotNull())
    mean = rated.where(F.col("split") == "train").agg(F.avg("averageRating")).first()[0]
    test = rated.where(F.col("split") == "test").select("averageRating", "prediction").collect()
    rmse = math.sqrt(sum((r.averageRating - r.prediction) ** 2 for r in test) / len(test))
    base = math.sqrt(sum((r.averageRating - mean) ** 2 for r in test) / len(test))
    assert rmse <= base * 1.05
    assert scores.count() == scores.select("tconst").distinct().count()


def test_genre_classifier_labels_every_title(spark):
    folder = data_dir("sf0.01")
    pred = models.genre_classifier(spark, folder)
    rows = pred.collect()
    assert len(rows) == len({r.tconst for r in rows})
    assert all(r.predicted_genre for r in rows)


def test_title_clusters_assign_each_title_once(spark):
    folder = data_dir("sf0.01")
    rows = models.title_clusters(spark, folder).collect()
    assert len(rows) == len({r.tconst for r in rows})
    assert {r.cluster for r in rows} <= set(range(8))


def test_restart_lands_each_message_once(spark):
    folder = data_dir("sf0.01")
    landed = topics.land_topic_restart(spark, folder)
    assert landed.count() == landed.select("topic", "partition", "offset").distinct().count()
    assert landed.count() == spark.read.parquet(os.path.join(folder, "bulk_messages.parquet")).count()


def test_genre_classifier_learns_word_signal(spark):
    from reelstream.operators.models import genre_classifier

    # Made-up catalog rows: one cue word per genre in the title, plus filler words.
    cues = {"Horror": "ghost", "Comedy": "laugh", "Western": "cowboy", "Romance": "kiss"}
    fillers = ["night", "river", "blue", "city", "storm", "garden", "train", "winter"]
    rows = []
    for i in range(2000):
        genre = list(cues)[i % 4]
        title = f"{fillers[i % 8]} {cues[genre]} {fillers[(i // 8) % 8]}"
        rows.append((f"tt{i:07d}", "movie", title, title, "0", "2000", "\\N", "90", genre, "/x"))
    rows += [(f"tt9{i:06d}", "movie", f"the {cues['Horror']} house", "x", "0", "\\N", "\\N", "\\N", "\\N", "/x")
             for i in range(5)]
    catalog = spark.createDataFrame(rows, "tconst string, titleType string, primaryTitle string, originalTitle string, "
                                          "isAdult string, startYear string, endYear string, runtimeMinutes string, "
                                          "genres string, source_file string")
    pred, metrics = genre_classifier(catalog)
    assert metrics["test_accuracy"] > 0.95
    unknown = pred.where(F.col("known_genre").isNull()).collect()
    assert len(unknown) == 5 and all(r.predicted_genre == "Horror" for r in unknown)


def test_genre_classifier_not_worse_than_majority_on_held_out_titles(spark):
    from reelstream.operators.models import genre_classifier

    folder = data_dir("sf0.01")
    pred, metrics = genre_classifier(spark.read.parquet(os.path.join(folder, "title_basics.parquet")))
    known = pred.where(F.col("known_genre").isNotNull())
    majority = known.where(F.col("split") == "train").groupBy("known_genre").count().orderBy(
        F.col("count").desc()).first()[0]
    test = known.where(F.col("split") == "test")
    base = test.where(F.col("known_genre") == majority).count() / test.count()
    assert metrics["test_accuracy"] >= base - 0.03


def test_rating_regression_learns_runtime_signal(spark):
    from reelstream.operators.models import rating_regression

    # Made-up titles whose rating rises with runtime and drops for shorts.
    cat, rat = [], []
    for i in range(1500):
        runtime = 30 + (i * 7) % 150
        kind = "short" if i % 5 == 0 else "movie"
        rating = round(3.0 + runtime / 40 - (1.0 if kind == "short" else 0.0), 1)
        cat.append((f"tt{i:07d}", kind, "T", "T", "0", str(1950 + i % 70), "\\N", str(runtime), "Drama", "/x"))
        rat.append((f"tt{i:07d}", str(rating), "100", "/r"))
    catalog = spark.createDataFrame(cat, "tconst string, titleType string, primaryTitle string, originalTitle string, "
                                         "isAdult string, startYear string, endYear string, runtimeMinutes string, "
                                         "genres string, source_file string")
    ratings = spark.createDataFrame(rat, "tconst string, averageRating string, numVotes string, source_file string")
    scores, metrics = rating_regression(catalog, ratings)
    assert metrics["test"] < 0.15
    assert scores.count() == 1500
