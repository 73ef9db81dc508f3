"""Lenient number parsing, years, genres and text keys, with ANSI mode on and off."""

import pytest

from reelstream.functions.parse import decade_of, genre_list, parse_rating, parse_runtime, parse_votes
from reelstream.functions.text import normalise, normalised_text

RATINGS = [(" 7.1 ", 7.1), ("1e1", 10.0), ("7,4", None), ("n/a", None), ("-1", -1.0), ("\\N", None), ("", None),
           (None, None), ("10.0", 10.0), ("abc", None), ("NaN", None), ("1.5d", None)]
VOTES = [("12.9", 12), (" 42 ", 42), ("1e3", None), ("3000000000", None), ("abc", None), ("\\N", None),
         ("", None), (None, None), ("-5", -5), ("2147483647", 2147483647), ("12.", None), ("2147483648", None),
         ("+7", 7), ("-0.5", 0), ("007", 7)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ratings_and_votes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(RATINGS, "t string, want double")
        got = [(r.t, r.got) for r in df.select("t", parse_rating("t").alias("got")).collect()]
        assert got == [(t, w) for t, w in RATINGS]
        dv = spark.createDataFrame(VOTES, "t string, want int")
        got = [(r.t, r.got) for r in dv.select("t", parse_votes("t").alias("got")).collect()]
        assert got == [(t, w) for t, w in VOTES]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_years_runtimes_genres(spark):
    df = spark.createDataFrame([("1999", "90", "Drama,Comedy"), ("\\N", "90 min", "\\N"), ("199", "-5", None),
                                ("2020", "0", "Drama,,\\N")], "y string, r string, g string")
    rows = df.select(decade_of("y").alias("d"), parse_runtime("r").alias("r"), genre_list("g").alias("g")).collect()
    assert [tuple(r) for r in rows] == [(1990, 90, ["Drama", "Comedy"]), (None, None, []), (None, None, None),
                                        (2020, None, ["Drama"])]


def test_normalised_text(spark):
    # Made-up titles: decomposed accents, full-width letters, mixed case and spacing.
    texts = ["Café  Noir", "CAFÉ noir", " café\tnoir ", "ＡＢＣ", "Straße", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(normalised_text("t").alias("n")).collect()]
    assert got == [normalise(t) for t in texts]
    assert got[:3] == ["café noir"] * 3
    assert got[3] == "abc" and got[4] == "strasse" and got[5] is None


def test_message_values_that_are_not_utf8_json(spark):
    from reelstream.operators.messages import quarantine_split, with_route
    from reelstream.operators.updates import decode_updates
    from reelstream.schemas import MESSAGE_SCHEMA
    import datetime

    # Made-up message values: invalid UTF-8, leading white space, a top-level array.
    values = [b'{"records": [{"tconst": "tt\\xff"}]}'.replace(b"\\xff", b"\xff"),
              b'\n {"batch_size": 1, "records": [{"tconst": "tt0000001", "source_file": "/a/x.tsv"}]}',
              b'[{"records": [{"tconst": "tt0000002"}]}]']
    ts = datetime.datetime(2026, 12, 1)
    df = spark.createDataFrame([(None, v, "t", 0, i, ts, 0) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    assert [(r.offset, r.tconst) for r in decode_updates(df).collect()] == [(1, "tt0000001")]
    routes = {r.offset: r.route for r in with_route(df).collect()}
    assert routes == {0: "rejected", 1: "x.tsv.json", 2: "rejected"}
    bad, good = quarantine_split(df)
    assert {r.offset: r.reason for r in bad.collect()} == {0: "not_json", 2: "not_json"}
    assert [r.offset for r in good.collect()] == [1]


def test_routes_of_odd_envelopes(spark):
    import datetime

    from reelstream.operators.messages import envelope_size_audit, route_key, with_route
    from reelstream.schemas import MESSAGE_SCHEMA

    # Made-up bulk messages covering each routing case.
    values = [
        '{"batch_size": 2, "records": [{"source_file": "/x/a/title.basics.tsv"}, {"source_file": "/y/b.tsv"}]}',
        '{"batch_size": 1, "records": [{"tconst": "tt0000001"}]}',
        '{"batch_size": 1, "records": [{"source_file": null}]}',
        '{"batch_size": 1, "records": [{"source_file": 7}]}',
        '{"batch_size": 1, "records": [null]}',
        '{"batch_size": 0, "records": []}',
        '{"batch_size": "x", "records": [{"source_file": "plain.tsv"}]}',
        '{"tconst": "tt0000001", "source_file": "/x/a.tsv"}',
        '{"records": [',
    ]
    ts = datetime.datetime(2026, 11, 30)
    df = spark.createDataFrame([(None, v.encode(), "batch_data", 0, i, ts, 0) for i, v in enumerate(values)],
                               MESSAGE_SCHEMA)
    routes = {r.offset: r.route for r in route_key(df).collect()}
    assert routes == {0: "title.basics.tsv.json", 1: "unknown_file.json", 2: None, 3: None, 4: None, 5: None,
                      6: "plain.tsv.json", 7: None, 8: None}
    landed = {r.offset: (r.route, r.n_records) for r in with_route(df).collect()}
    assert landed[2] == ("rejected", 1) and landed[5] == ("rejected", 0) and landed[7] == ("rejected", None)
    audit = {r.offset: (r.declared, r.actual) for r in envelope_size_audit(df).collect()}
    assert audit == {6: (None, 1)}
