"""Column expressions over message values: JSON envelopes, routes and checks.

A message value is UTF-8 JSON. A well-formed one is an envelope
``{"batch_size": n, "records": [record, ...]}``; producers with batching off send the bare
record instead. One rule says what counts as a message for decoding, routing and checks
alike: the value is one JSON object and nothing else, and of repeated keys the last one
counts. Values are parsed straight to the few fields that a job needs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstream.schemas import record_struct

# Route given to messages that cannot be landed under a source file's name.
REJECTED_ROUTE = "rejected"
# Route of an envelope whose first record carries no source_file key.
UNKNOWN_ROUTE = "unknown_file.json"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Follows each value inside an array, so that text behind a value's end breaks the array.
_END = "end_of_message"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def value_text(value: Column = None) -> Column:
    """The message value as text."""
    return (value if value is not None else F.col("value")).cast("string")


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _whole_value(text: Column, fields: str) -> Column:
    """The fields of a value that is one UTF-8 JSON object and nothing else; NULL for any other value."""
    around = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]'))
    parsed = F.from_json(around, f"array<struct<{fields}, {_END}: boolean>>", _STRICT)
    return once(F.when(F.is_valid_utf8(text), parsed), lambda p: F.when(
        (F.size(p) == 2) & F.get(p, F.lit(1))[_END], F.get(p, F.lit(0))))


def _elements(text: Column) -> Column:
    """The elements of ``records`` as text, whatever their JSON types."""
    return _whole_value(text, "records: array<string>")["records"]


def decoded_records(fields, value: Column = None) -> Column:
    """The ``records`` array of an envelope as structs of text fields, one for each element.

    Elements that are not objects give NULL fields. NULL when the value is not a JSON object, is
    truncated or followed by other text, or has no array.
    """
    text, record = value_text(value), record_struct(fields)
    typed = _whole_value(text, f"records: array<{record.simpleString()}>")["records"]
    # Only an array with an element that isn't an object needs the slower way.
    return F.coalesce(typed, F.transform(_elements(text), lambda r: F.from_json(r, record, _STRICT)))


def object_records(fields, value: Column = None) -> Column:
    """Like ``decoded_records``, but only the elements that are JSON objects."""
    text, record = value_text(value), record_struct(fields)
    typed = F.filter(_whole_value(text, f"records: array<{record.simpleString()}>")["records"], lambda r: r.isNotNull())
    objects = F.filter(_elements(text), lambda r: r.startswith("{"))
    return F.coalesce(typed, F.transform(objects, lambda r: F.from_json(r, record, _STRICT)))


def message_fields(value: Column = None) -> Column:
    """What routing and checks need of a message: a struct, NULL unless the value is a JSON object.

    ``records`` holds the key and source file of each record, with their JSON types: a field is
    NULL if its key is absent and a variant null if the JSON holds null. It is NULL when the
    message has no array ``records`` or one with other elements than objects and nulls; then
    ``elements`` holds that array's elements as text and ``keys`` the message's own keys.
    """
    text = value_text(value)
    known = _whole_value(
        text, "batch_size: variant, records: array<struct<tconst: variant, source_file: variant>>")
    return once(known, lambda m: F.when(m.isNotNull(), F.struct(
        m["batch_size"].alias("batch_size"), m["records"].alias("records"),
        F.when(m["records"].isNull(), _elements(text)).alias("elements"),
        F.when(m["records"].isNull(), F.json_object_keys(text)).alias("keys"))))


def record_count(message: Column) -> Column:
    """Length of the ``records`` array, NULL when the message has none."""
    n = F.when(message["records"].isNotNull(), F.size(message["records"])).when(
        message["elements"].isNotNull(), F.size(message["elements"]))
    return n.cast("int")


def first_source(message: Column) -> Column:
    """The first record's ``source_file`` with its JSON type, inside a struct that is NULL unless
    the first record is an object."""
    element = F.get(message["elements"], F.lit(0))
    odd = F.when(element.startswith("{"), F.from_json(element, "source_file variant", _STRICT)["source_file"])
    first = F.get(message["records"], F.lit(0))
    return F.when(first.isNotNull(), F.struct(first["source_file"].alias("source_file"))).when(
        element.startswith("{"), F.struct(odd.alias("source_file")))


def source_path(message: Column) -> Column:
    """The first record's ``source_file`` when it is a string, else NULL."""
    source = first_source(message)["source_file"]
    return F.when(F.schema_of_variant(source) == "STRING", F.variant_get(source, "$", "string"))


def route_of(message: Column, unroutable=None) -> Column:
    """Landing route of an envelope, decided by its first record's ``source_file``.

    The base name after the last '/' plus '.json' when it is a string,
    ``unknown_file.json`` when the key is absent, and ``unroutable`` otherwise.
    """
    first, path = first_source(message), source_path(message)
    return (
        F.when(path.isNotNull(), F.concat(F.substring_index(path, "/", -1), F.lit(".json")))
        .when(first.isNotNull() & first["source_file"].isNull(), F.lit(UNKNOWN_ROUTE))
        .otherwise(F.lit(unroutable).cast("string"))
    )


def declared_batch_size(message: Column) -> Column:
    """``batch_size`` when it is a JSON integer within 32 bits, else NULL."""
    size = message["batch_size"]
    return F.when(F.schema_of_variant(size).isin(_INTEGER_TYPES), F.try_variant_get(size, "$", "int"))
