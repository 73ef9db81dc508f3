"""Lenient parsing of the text fields the title and rating files carry.

Every function here builds a Column from built-in expressions, so the work stays in
generated JVM code and gives the same answer whether or not ANSI mode is on.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two-character text the source files use for a missing value.
NULL_MARKER = "\\N"

# Decimal text with an optional sign and exponent, white space around.
RATING_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
# A count: optional sign, digits, an optional fraction that is dropped, white space around.
VOTES_PATTERN = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"
YEAR_PATTERN = r"^[0-9]{4}\z"
POSITIVE_INT_PATTERN = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rating(c) -> Column:
    """Rating text to double; anything but trimmed decimal text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(RATING_PATTERN), F.regexp_extract(c, RATING_PATTERN, 1)).try_cast("double")


def parse_rating_decimal(c) -> Column:
    """Rating text as an exact DECIMAL(38,18), for sums and means without rounding drift."""
    c = _col(c)
    return F.when(c.rlike(RATING_PATTERN), F.regexp_extract(c, RATING_PATTERN, 1)).try_cast("decimal(38,18)")


def exact_mean_rating(c) -> Column:
    """Mean of parsed ratings computed on exact decimals, returned as double.

    Means of one-decimal ratings then land on the double nearest the true value, so
    equal means compare equal and thresholds such as "at least one point" are exact.
    Values too large for the decimal fall back to a plain double mean.
    """
    as_double = parse_rating(c)
    as_decimal = parse_rating_decimal(c)
    exact = F.try_avg(as_decimal).cast("double")
    return F.when((F.count(as_double) == F.count(as_decimal)) & exact.isNotNull(), exact).otherwise(F.avg(as_double))


def decimal_of(rating) -> Column:
    """A parsed rating (double) as the exact decimal of its shortest text form."""
    return _col(rating).cast("string").try_cast("decimal(38,18)")


def parse_votes(c) -> Column:
    """Vote text to int: the integer part of a plain number, NULL outside 32 bits."""
    c = _col(c)
    return F.when(c.rlike(VOTES_PATTERN), F.regexp_extract(c, VOTES_PATTERN, 1)).try_cast("int")


def parse_year(c) -> Column:
    """A year written as exactly four ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(YEAR_PATTERN), c).try_cast("int")


def decade_of(c) -> Column:
    """The year rounded down to a multiple of ten, for four-digit years."""
    y = parse_year(c)
    return (F.floor(y / 10) * 10).cast("int")


def parse_runtime(c) -> Column:
    """Runtime minutes written as ASCII digits with a value above zero, else NULL."""
    c = _col(c)
    v = F.when(c.rlike(POSITIVE_INT_PATTERN), c).try_cast("int")
    return F.when(v > 0, v)


def genre_list(c) -> Column:
    """Genre names split on ',' without the null marker and empty names."""
    return F.filter(F.split(_col(c), ",", -1), lambda g: (g != "") & (g != NULL_MARKER))
