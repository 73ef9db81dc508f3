"""Which message values count as JSON objects, for decoding, routing and quarantine alike."""

import pytest
from pyspark.sql import functions as F

from reelstream.operators.messages import quarantine_split, route_key
from reelstream.operators.updates import decode_updates
from reelstream.plans.topics import split_messages

RECORD = '{"tconst": "b", "source_file": "/d/x.tsv"}'
# Made-up values with the keys they decode to, their route and the reason to set them aside.
CASES = [
    ('{"records": [%s]}' % RECORD, ["b"], "x.tsv.json", None),
    (' {"records": [%s]} \n' % RECORD, ["b"], "x.tsv.json", None),
    ('{"records": ["x", %s]}' % RECORD, [None, "b"], None, "null_record"),
    ('{"records": [null, %s, 7]}' % RECORD, [None, "b", None], None, "null_record"),
    ('{"records": [%s]} junk' % RECORD, [], None, "not_json"),
    ('{"records": [%s]}] junk' % RECORD, [], None, "not_json"),
    ('{"records": [%s]}, {}' % RECORD, [], None, "not_json"),
    ("{'records': [{'tconst': 'b'}]}", [], None, "not_json"),
    ('[{"records": [%s]}]' % RECORD, [], None, "not_json"),
    ('{"records": [%s' % RECORD, [], None, "not_json"),
    (RECORD, [], None, "bare_record"),
    ('{"records": []}', [], None, "no_records"),
    ('{"records": "x"}', [], None, "no_records"),
    ('{"records": [%s], "x": NaN}' % RECORD, [], None, "not_json"),
    ('{"records": [{"tconst": "b", "averageRating": Infinity}]}', [], None, "not_json"),
    # Of repeated keys, the last counts everywhere.
    ('{"records": [], "records": [%s]}' % RECORD, ["b"], "x.tsv.json", None),
    ('{"records": [{"source_file": "/a", "tconst": "a", "tconst": "b", "source_file": "/d/x.tsv"}]}', ["b"], "x.tsv.json", None),
    ('{"records": [{"tconst": "b", "k": {"a": 1, "a": 2}, "source_file": "x.tsv"}], "k": 1, "k": 2}', ["b"], "x.tsv.json", None),
    ('{"records": [%s, 7]}' % RECORD, ["b", None], "x.tsv.json", "null_record"),
    ('{"records": [{"tconst": "b"}]}', ["b"], "unknown_file.json", None),
    ('{"records": [{"tconst": "b", "source_file": 5}]}', ["b"], None, None),
    ('{"records": [{"tconst": "b", "source_file": null}]}', ["b"], None, None),
    ('{"records": null, "tconst": "b"}', [], None, "no_records"),
    ('"text"', [], None, "not_json"),
    ("", [], None, "not_json"),
    (None, [], None, "not_json"),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(value, "t", 0, i) for i, (value, *_) in enumerate(CASES)]
    return spark.createDataFrame(rows, "value string, topic string, partition int, offset long").withColumn(
        "value", F.col("value").cast("binary")).withColumn("timestamp", F.lit(0).cast("timestamp"))


def test_one_rule_decides_what_is_a_message(messages):
    decoded = {i: [] for i in range(len(CASES))}
    for r in decode_updates(messages).orderBy("offset", "position").collect():
        decoded[r.offset].append(r.tconst)
    routes = {r.offset: r.route for r in route_key(messages).collect()}
    reasons = {r.offset: r.reason for r in quarantine_split(messages)[0].collect()}
    for i, (value, keys, route, reason) in enumerate(CASES):
        assert (decoded[i], routes[i], reasons.get(i)) == (keys, route, reason), value


def test_messages_are_either_set_aside_or_kept_unchanged(spark, messages, tmp_path):
    quarantine, clean = (spark.read.parquet(p) for p in split_messages(spark, messages, str(tmp_path)))
    good = [i for i, case in enumerate(CASES) if case[3] is None]
    assert sorted(clean.collect()) == sorted(messages.where(F.col("offset").isin(good)).collect())
    assert quarantine.count() == len(CASES) - len(good)
