"""Reports over raw topic messages: routes, envelope checks, offsets and copies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstream.functions.messages import (
    REJECTED_ROUTE,
    declared_batch_size,
    decoded_records,
    message_fields,
    object_records,
    once,
    record_count,
    route_of,
    source_path,
)

MESSAGE_KEY = ["topic", "partition", "offset"]


def with_route(messages: DataFrame, unroutable=REJECTED_ROUTE) -> DataFrame:
    """Adds ``route`` and ``n_records`` (length of a records array, else NULL)."""
    found = once(message_fields(), lambda m: F.struct(
        route_of(m, unroutable=unroutable).alias("route"), record_count(m).alias("n_records")))
    # A generated row, unlike a computed column, isn't parsed again for each later filter.
    return messages.select("*", F.inline(F.array(found)))


def route_key(messages: DataFrame) -> DataFrame:
    return with_route(messages, unroutable=None).select(*MESSAGE_KEY, "route")


def landed_route_counts(messages: DataFrame) -> DataFrame:
    return with_route(messages).groupBy("route").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("long").alias("n_records"),
    )


def route_collisions(messages: DataFrame) -> DataFrame:
    """Routes fed by envelopes from two or more folders (routing keeps only the base name)."""
    found = once(message_fields(), lambda m: F.struct(route_of(m).alias("route"), source_path(m).alias("path")))
    folders = messages.select(F.inline(F.array(found))).where(F.col("path").isNotNull()).select(
        "route", F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1).alias("folder")).distinct()
    return folders.groupBy("route").agg(
        F.count(F.lit(1)).cast("int").alias("n_folders"),
        F.array_sort(F.collect_list("folder")).alias("folders"),
    ).where(F.col("n_folders") >= 2)


def envelope_size_audit(messages: DataFrame) -> DataFrame:
    """Envelopes whose declared ``batch_size`` is missing, not an int, or not the array length."""
    sizes = once(message_fields(), lambda m: F.struct(
        declared_batch_size(m).alias("declared"), record_count(m).alias("actual")))
    return messages.select(*MESSAGE_KEY, F.inline(F.array(sizes))).where(
        F.col("actual").isNotNull() & (F.col("declared").isNull() | (F.col("declared") != F.col("actual"))))


def quarantine_reason(message: Column) -> Column:
    """The first failed check of an update message, or NULL when it passes."""
    records, keys = message["records"], message["keys"]
    return (
        F.when(message.isNull(), F.lit("not_json"))
        .when(records.isNull() & ~F.array_contains(keys, "records") & F.array_contains(keys, "tconst"), F.lit("bare_record"))
        .when(F.coalesce(record_count(message), F.lit(0)) == 0, F.lit("no_records"))
        .when(records.isNull() | F.exists(records, lambda r: r.isNull()), F.lit("null_record"))
        .when(F.exists(records, lambda r: r["tconst"].isNull() | F.is_variant_null(r["tconst"])), F.lit("no_key"))
    )


def quarantine_split(messages: DataFrame):
    """(failing messages with ``reason``, passing messages unchanged)."""
    checked = messages.select("*", F.explode(F.array(once(message_fields(), quarantine_reason))).alias("reason"))
    return checked.where(F.col("reason").isNotNull()), checked.where(F.col("reason").isNull()).drop("reason")


def running_max_before(df: DataFrame, group, order: str, value: str, chunk: int = 1 << 20) -> Column:
    """Adds ``_before``: the largest ``value`` among rows of the group with a smaller ``order``.

    A window over a whole topic partition would run in one task. Offsets are cut into
    chunks instead: a prefix maximum over the small table of chunk maxima plus a window
    inside one chunk give the same answer with bounded work per task.
    """
    group = list(group)
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / chunk))
    chunk_max = chunked.groupBy(*group, "_chunk").agg(F.max(value).alias("_cmax"))
    prev = chunk_max.select(*group, "_chunk", F.max("_cmax").over(
        Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    inner = F.max(value).over(
        Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    return chunked.withColumn("_inner", inner).join(prev, [*group, "_chunk"]).withColumn(
        "_before", F.greatest("_prev", "_inner")).drop("_chunk", "_prev", "_inner")


def late_messages(messages: DataFrame, tolerance_minutes: int = 10) -> DataFrame:
    m = running_max_before(messages.select(*MESSAGE_KEY, "timestamp"), ["topic", "partition"], "offset", "timestamp")
    lag = F.unix_micros(F.col("_before")) - F.unix_micros(F.col("timestamp"))
    return m.where(lag > tolerance_minutes * 60 * 1000000).select(
        *MESSAGE_KEY, "timestamp", F.col("_before").alias("high_mark"),
        F.floor(lag / 1000000).cast("long").alias("lateness"))


def partition_offsets(messages: DataFrame) -> DataFrame:
    m = running_max_before(messages.select(*MESSAGE_KEY, "timestamp"), ["topic", "partition"], "offset", "timestamp")
    return m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("timestamp") < F.col("_before"), 1)).alias("n_late"),
    )


def first_copies(messages: DataFrame, copies=None) -> DataFrame:
    """One row per distinct value: its first copy by (timestamp, partition, offset) and copies.

    ``copies`` names a column with the copies that each row already stands for.
    """
    agg = messages.groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("_first"),
        (F.sum(copies) if copies else F.count(F.lit(1))).alias("n_copies"),
    )
    return agg.select("_first.topic", "_first.partition", "_first.offset", "_first.timestamp", "value", "n_copies")


def routed_records(messages: DataFrame, route: str, fields, keep=()) -> DataFrame:
    """Records of the envelopes routed to ``route``, as text columns with a fixed schema.

    ``keep`` names columns of the message to carry along; the record's ``position`` is then added too.
    """
    routed = with_route(messages, unroutable=None).where(F.col("route") == route)
    columns = [F.col(f"r.{f}").alias(f) for f in fields]
    return routed.select(*keep, F.posexplode(decoded_records(fields)).alias("position", "r")).select(
        *keep, *(["position"] if keep else []), *columns)


def bare_records(messages: DataFrame) -> DataFrame:
    """Messages that are records without an envelope, with ``value`` repaired: an envelope around the whole record."""
    keys = once(message_fields(), lambda m: m["keys"])
    bare = F.array_contains("_keys", "tconst") & ~F.array_contains("_keys", "records")
    value = F.concat(F.lit('{"batch_size": 1, "records": ['), F.col("value").cast("string"), F.lit("]}"))
    return messages.select("*", F.explode(F.array(keys)).alias("_keys")).where(bare).drop("_keys").withColumn("value", value)


def delivery_differences(expected: DataFrame, messages: DataFrame) -> DataFrame:
    """Pairs of source_file and tconst that occur on more or fewer delivered records than expected ones.

    Both sides are counted before they meet, so a pair is one row a side however often it occurs.
    """
    pair = ["source_file", "tconst"]
    delivered = messages.select(F.inline(object_records(pair)))
    counts = expected.select(*pair, F.lit(1).alias("e"), F.lit(0).alias("d")).unionByName(
        delivered.select(*pair, F.lit(0).alias("e"), F.lit(1).alias("d"))).groupBy(*pair).agg(
        F.sum("e").alias("n_expected"), F.sum("d").alias("n_delivered"))
    return counts.where("n_expected != n_delivered")
