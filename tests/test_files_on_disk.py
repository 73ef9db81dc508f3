"""Reading real delimited files: numbered lines across splits, and the header-named scan."""

import json
import os

from reelstream.operators.delimited import pack_envelopes
from reelstream.plans.files import publish_paths, upload_folders
from reelstream.plans.topics import land_all
from reelstream.sources.delimited import read_drop_folder, read_lines, read_tsv
from reelstream.sources.topic import FileTopic
from reelstream.streaming.landing import landed_messages, read_landed_records


def test_line_numbers_survive_file_splits(spark, tmp_path):
    # Made-up rating rows; the small split size forces each file into several splits.
    folder = tmp_path / "drop"
    folder.mkdir()
    expected = {}
    for name, n in (("a.tsv", 3000), ("b.tsv", 17)):
        lines = ["tconst\taverageRating\tnumVotes"] + [f"tt{i:07d}\t{i % 10}.{i % 7}\t{i}" for i in range(n)]
        lines[5:5] = [""]
        (folder / name).write_text("\n".join(lines) + "\n")
        expected[name] = lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, str(folder))
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r.path), {})[r.line_no] = r.line
    for name, lines in expected.items():
        assert got[name] == {i + 1: line for i, line in enumerate(lines)}
    env = pack_envelopes(df, size=10).collect()
    per_file = {}
    for e in env:
        per_file.setdefault(os.path.basename(e.source_file), []).append(e.batch_size)
    assert sum(per_file["a.tsv"]) == 3000 and len(per_file["a.tsv"]) == 300
    assert sorted(per_file["b.tsv"]) == [7, 10]


def test_read_tsv_keeps_quotes_and_tags_files(spark, tmp_path):
    # A made-up file with a stray quote that must not swallow the following line.
    p = tmp_path / "r.tsv"
    p.write_text('tconst\taverageRating\tnumVotes\ntt0000001\t"7.1\t10\ntt0000002\t\\N\t5\n')
    rows = read_tsv(spark, str(p)).collect()
    assert [(r.tconst, r.averageRating, r.numVotes) for r in rows] == [
        ("tt0000001", '"7.1', "10"), ("tt0000002", "\\N", "5")]
    assert all(r.source_file.endswith("r.tsv") for r in rows)


def test_drop_folder_selection_and_landed_records(spark, tmp_path):
    # A made-up drop folder: only a.tsv is selected (b.TSV, c.txt and sub/d.tsv are not).
    folder = tmp_path / "drop"
    (folder / "sub").mkdir(parents=True)
    for name in ("a.tsv", "b.TSV", "c.txt", "sub/d.tsv"):
        (folder / name).write_text("tconst\tnumVotes\ntt0000001\t5\n")
    lines = read_drop_folder(spark, str(folder))
    assert {os.path.basename(r.path) for r in lines.collect()} == {"a.tsv"}


def test_drop_folder_reads_names_that_spark_hides(spark, tmp_path):
    # Made-up files, of which Spark's own listing shows only a.tsv and _c=1.tsv.
    names = ["a.tsv", "_b.tsv", "_c=1.tsv", ".d.tsv"]
    folder = tmp_path / "drop 1"
    folder.mkdir()
    for name in names:
        (folder / name).write_text(f"tconst\n{name}\n")
    rows = read_drop_folder(spark, str(folder)).collect()
    assert sorted((os.path.basename(r.path), r.line_no, r.line) for r in rows) == sorted(
        row for name in names for row in ((name, 1, "tconst"), (name, 2, name)))
    assert len({os.path.dirname(r.path) for r in rows}) == 1


def test_unreadable_files_are_logged_and_the_others_published(spark, tmp_path, caplog):
    # Made-up files: one is named and also in the folder, one is missing, one is a folder.
    drop = tmp_path / "in" / "b1" / "d1"
    (drop / "sub.tsv").mkdir(parents=True)
    for name in ("a.tsv", "_b.tsv", "c.TXT", "d.txt"):
        (drop / name).write_text(f"tconst\tsource_file\n{name}\t\n\nlast {name}")
    (drop / "empty.tsv").write_text("tconst\n")
    topic = FileTopic(str(tmp_path / "topic"), "batch_data")
    files = [f"{drop}/{name}" for name in ("a.tsv", "c.TXT", "missing.tsv", "sub.tsv")]
    sent = publish_paths(spark, topic, files, [str(drop)], root=str(tmp_path))
    found = sorted((os.path.basename(r.source_file), r.line_no, r.selected_by, json.loads(r.value)["tconst"]) for r in sent.collect())
    assert found == sorted((name, line, by, text) for name, by in (("a.tsv", "file"), ("a.tsv", "folder"), ("_b.tsv", "folder"), ("c.TXT", "file"))
                           for line, text in ((2, name), (4, f"last {name}")))
    assert all(json.loads(r.value)["source_file"] == r.source_file and r.source_file.startswith("/in/b1/d1/") for r in sent.collect())
    assert {name for name in ("missing.tsv", "sub.tsv") if any(name in m for m in caplog.messages)} == {"missing.tsv", "sub.tsv"}
    # What was published can be read back, and more can follow.
    publish_paths(spark, topic, [], [str(drop)], size=10)
    messages = topic.read(spark).collect()
    assert len(messages) == 8 + 2 and len({(m.partition, m.offset) for m in messages}) == 10
    assert all(m.key is None and m.topic == "batch_data" for m in messages)
    assert sorted(len(json.loads(m.value)["records"]) for m in messages if b"records" in m.value) == [2, 2]


def test_uploads_load_each_name_once(spark, tmp_path):
    # Made-up drop folders with odd names; one name is in the target already, with other content.
    drops, targets = [str(tmp_path / "in" / d) for d in "xy"], [str(tmp_path / "out" / d) for d in "xy"]
    os.makedirs(f"{drops[0]}/sub")
    for name, content in (("007", b"a\n\nb"), ("_hidden", b""), (".dot", b"\xff\r\n\n"), ("old", b"new content\n")):
        with open(f"{drops[0]}/{name}", "wb") as f:
            f.write(content)
    os.makedirs(targets[0])
    with open(f"{targets[0]}/old", "w") as f:
        f.write("kept")
    first = sorted(map(tuple, upload_folders(spark, zip(drops, targets)).collect()))
    assert first == [(targets[0], ".dot", True, 2), (targets[0], "007", True, 3), (targets[0], "_hidden", True, 0), (targets[0], "old", False, None)]
    assert open(f"{targets[0]}/.dot", "rb").read() == b"\xff\r\n\n" and open(f"{targets[0]}/old").read() == "kept"
    assert os.path.isdir(targets[1])
    assert [r.loaded for r in upload_folders(spark, zip(drops, targets)).collect()] == [False] * 4


def test_values_with_line_breaks_land_as_one_line(spark, tmp_path):
    # Made-up values: breaks between JSON tokens, text that looks escaped, bytes that aren't UTF-8, nothing.
    record = '{"tconst": "tt1",\n"source_file": "/d/title.ratings.tsv"}'
    values = [('{"records": [%s]}' % record).encode(), b"hex:00", b"a\r\nb\xff", b"", b"plain \xff"]
    topic = FileTopic(str(tmp_path / "topic"), "batch_data")
    topic.publish(spark.createDataFrame([(v,) for v in values], "value binary"))
    root = land_all(topic.stream(spark), str(tmp_path))
    assert sorted(bytes(r.value) for r in landed_messages(spark, root).collect()) == sorted(values)
    assert [r.tconst for r in read_landed_records(spark, root, "title.ratings.tsv.json", ["tconst"]).collect()] == ["tt1"]
    assert read_landed_records(spark, root, "nothing.json", ["tconst"]).count() == 0


def test_plain_landed_files_are_read_too(spark, tmp_path):
    # A made-up landing zone with one file of JSON lines for each source; one line is malformed.
    (tmp_path / "title.ratings.tsv.json").write_text('{"records": [{"tconst": "tt1"}, null]}\n{"records": [\n{"records": [{"tconst": "tt2"}]}\n')
    rows = read_landed_records(spark, str(tmp_path), "title.ratings.tsv.json", ["tconst"]).collect()
    assert sorted(str(r.tconst) for r in rows) == ["None", "tt1", "tt2"]


def test_landing_round_trip(spark, tmp_path):
    from reelstream.schemas import MESSAGE_SCHEMA, RATING_COLUMNS
    from reelstream.streaming.landing import landed_index, start_landing
    from reelstream.streaming.runner import run_until_drained
    import datetime

    # Made-up bulk messages: two files sharing a base name, a bare record and a broken value.
    env = [{"batch_size": 1, "records": [{"tconst": "tt0000001", "averageRating": "7.0", "numVotes": "3",
                                          "source_file": "/a/title.ratings.tsv"}]},
           {"batch_size": 2, "records": [{"tconst": "tt0000002", "source_file": "/b/title.ratings.tsv"}, None]}]
    values = [json.dumps(e) for e in env] + ['{"tconst": "tt0000003"}', '{"records": [']
    ts = datetime.datetime(2026, 11, 30)
    rows = [(None, v.encode(), "batch_data", 0, i, ts, 0) for i, v in enumerate(values)]
    topic = str(tmp_path / "topic")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(topic)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(topic)
    root = str(tmp_path / "landing")
    run_until_drained(start_landing(stream, root, str(tmp_path / "cp"), trigger={"availableNow": True}))
    idx = {r.offset: (r.route, r.n_records) for r in landed_index(spark, root).collect()}
    assert idx == {0: ("title.ratings.tsv.json", 1), 1: ("title.ratings.tsv.json", 2), 2: ("rejected", None),
                   3: ("rejected", None)}
    recs = read_landed_records(spark, root, "title.ratings.tsv.json", RATING_COLUMNS).collect()
    assert sorted((r.tconst, r.numVotes) for r in recs if r.tconst) == [("tt0000001", "3"), ("tt0000002", None)]
    assert len(recs) == 3


def test_source_file_header_is_replaced_by_the_path(spark):
    from reelstream.operators.delimited import publish_files

    # Made-up lines of one drop file whose header already names a source_file column.
    rows = [("/data/incoming/b1/d01/x.tsv", 1, "tconst\tsource_file"), ("/data/incoming/b1/d01/x.tsv", 2, "tt0000001\told")]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    env = publish_files(lines).collect()
    assert len(env) == 1
    assert json.loads(env[0].value)["records"] == [{"tconst": "tt0000001", "source_file": "/data/incoming/b1/d01/x.tsv"}]


def test_tsv_record_rules_on_made_up_lines(spark):
    from reelstream.operators.delimited import scan_tsv_dir

    # Made-up lines of one drop file: marker, empty, short, long, blank and quoted fields.
    path = "/data/incoming/b1/d01/title.ratings.tsv"
    lines = ["tconst\taverageRating\tnumVotes", "tt0000001\t\\N\t5", "tt0000002\t\t7", "tt0000003\t7.0",
             "tt0000004\t7.0\t9\textra", "", '"tt0000005" x\t"7.1\t3', "tt0000006\t6.0\t1"]
    df = spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)],
                               "path string, line_no long, line string")
    got = {r.line_no: dict(r.record) for r in scan_tsv_dir(df).collect()}
    assert got == {
        2: {"tconst": "tt0000001", "averageRating": "\\N", "numVotes": "5"},
        3: {"tconst": "tt0000002", "averageRating": None, "numVotes": "7"},
        4: {"tconst": "tt0000003", "averageRating": "7.0", "numVotes": None},
        5: {"tconst": "tt0000004", "averageRating": "7.0", "numVotes": "9"},
        7: {"tconst": '"tt0000005" x', "averageRating": '"7.1', "numVotes": "3"},
        8: {"tconst": "tt0000006", "averageRating": "6.0", "numVotes": "1"},
    }
