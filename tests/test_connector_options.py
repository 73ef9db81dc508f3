"""Options handed to the message-topic source and sink, and the serving sink's format."""

from reelstream.sources.topic import as_messages, kafka_sink_options, kafka_source_options


def test_source_options_subscribe_from_earliest():
    opts = kafka_source_options("broker:9092", "realtime_data")
    assert opts["subscribe"] == "realtime_data"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["failOnDataLoss"] == "true"
    assert "maxOffsetsPerTrigger" not in opts
    assert kafka_source_options("b", "t", max_offsets_per_trigger=1000)["maxOffsetsPerTrigger"] == "1000"


def test_sink_options_gzip_and_linger():
    opts = kafka_sink_options("broker:9092", "batch_data")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "topic": "batch_data",
                    "kafka.compression.type": "gzip", "kafka.linger.ms": "100"}


def test_messages_are_keyless_bytes(spark):
    df = as_messages(spark.createDataFrame([('{"batch_size": 1}',)], "value string"))
    assert df.columns == ["value"]
    assert dict(df.dtypes)["value"] == "binary"


def test_snapshot_sink_format_and_options(spark, tmp_path):
    from reelstream.streaming.refresh import SnapshotWriter
    from reelstream.schemas import MESSAGE_SCHEMA
    import datetime

    # Made-up catalog, baseline and one update message.
    catalog = spark.createDataFrame([("tt0000001", "movie", "A", "A", "0", "1999", "\\N", "90", "Drama", "/x")],
                                    "tconst string, titleType string, primaryTitle string, originalTitle string, "
                                    "isAdult string, startYear string, endYear string, runtimeMinutes string, "
                                    "genres string, source_file string")
    baseline = spark.createDataFrame([("tt0000001", "5.0", "10", "/r")],
                                     "tconst string, averageRating string, numVotes string, source_file string")
    msg = b'{"batch_size": 1, "records": [{"tconst": "tt0000001", "averageRating": "6.5", "numVotes": null}]}'
    batch = spark.createDataFrame([(None, msg, "realtime_data", 0, 0, datetime.datetime(2026, 12, 1), 0)],
                                  MESSAGE_SCHEMA)
    sink = str(tmp_path / "serving")
    writer = SnapshotWriter(catalog, baseline, sink, fmt="json", options={"compression": "none"})
    writer(batch, 0)
    rows = spark.read.json(sink).collect()
    assert [(r.tconst, r.averageRating, r.numVotes) for r in rows] == [("tt0000001", 6.5, 10)]
    assert writer.row_counts == {0: 1}
    writer.close()


def test_table_stream_reads_a_folder_table(spark, tmp_path):
    from reelstream.schemas import MESSAGE_SCHEMA
    from reelstream.sources.tables import read_table_stream
    from reelstream.streaming.runner import result_table
    import datetime

    # Made-up messages stored as a folder of part files rather than one file.
    rows = [(None, b"{}", "realtime_data", p, o, datetime.datetime(2026, 12, 1), 0) for p in range(3) for o in range(4)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3).write.parquet(str(tmp_path / "update_messages.parquet"))
    stream = read_table_stream(spark, str(tmp_path), "update_messages")
    counts = result_table(spark, stream.groupBy("partition").count(), "folder_table")
    assert sorted((r.partition, r["count"]) for r in counts.collect()) == [(0, 4), (1, 4), (2, 4)]


def test_snapshot_writer_rereads_loaders_each_batch(spark, tmp_path):
    from reelstream.streaming.refresh import SnapshotWriter
    from reelstream.schemas import MESSAGE_SCHEMA
    import datetime

    # Made-up catalog folder that gains a title between two micro-batches.
    cat_schema = ("tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, "
                  "startYear string, endYear string, runtimeMinutes string, genres string, source_file string")
    folder = str(tmp_path / "catalog")
    spark.createDataFrame([("tt0000001", "movie", "A", "A", "0", "1999", "\\N", "90", "Drama", "/x")],
                          cat_schema).write.parquet(folder)
    baseline = spark.createDataFrame([], "tconst string, averageRating string, numVotes string, source_file string")
    writer = SnapshotWriter(lambda: spark.read.parquet(folder), lambda: baseline, str(tmp_path / "serving"))
    msg = b'{"records": [{"tconst": "tt0000002", "averageRating": "6.0", "numVotes": "7"}]}'
    batch = spark.createDataFrame([(None, msg, "t", 0, 0, datetime.datetime(2026, 12, 1), 0)], MESSAGE_SCHEMA)
    writer(batch, 0)
    assert writer.row_counts[0] == 1
    spark.createDataFrame([("tt0000002", "movie", "B", "B", "0", "2001", "\\N", "80", "Crime", "/y")],
                          cat_schema).write.mode("append").parquet(folder)
    writer(batch, 1)
    rows = spark.read.parquet(str(tmp_path / "serving")).collect()
    assert sorted((r.tconst, r.averageRating) for r in rows) == [("tt0000001", None), ("tt0000002", 6.0)]
    writer.close()
