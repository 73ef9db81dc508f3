"""Column lists and schemas shared by the jobs."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields of a catalog record, in the order the title files carry them.
CATALOG_FIELDS = [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
]
CATALOG_COLUMNS = CATALOG_FIELDS + ["source_file"]

# Fields of a rating record.
RATING_FIELDS = ["tconst", "averageRating", "numVotes"]
RATING_COLUMNS = RATING_FIELDS + ["source_file"]

# Columns of the serving table, in order.
SERVING_COLUMNS = [
    "tconst", "primaryTitle", "originalTitle", "titleType", "genres",
    "startYear", "runtimeMinutes", "averageRating", "numVotes",
]

# Columns a message-topic source delivers.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Lines of delimited files: one row per line, numbered from 1.
LINES_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])


def record_struct(fields):
    """A struct of text fields, as records arrive inside an envelope."""
    return StructType([StructField(f, StringType()) for f in fields])
