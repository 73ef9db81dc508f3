"""Shared pieces of the DuckDB reference SQL that tests compare the jobs with.

DuckDB is an independent engine, so each statement restates a job's definition in
plain SQL over the same named tables.
"""

# Rating text to DOUBLE: trimmed decimal text with optional exponent, else NULL.
RATING_SQL = (
    r"(CASE WHEN regexp_full_match({x}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"
    r" THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END)"
)
# Rating text to an exact DECIMAL, for sums and means without rounding drift.
RATING_DEC_SQL = (
    r"(CASE WHEN regexp_full_match({x}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"
    r" THEN TRY_CAST(trim({x}, ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DECIMAL(38, 18)) END)"
)
# Vote text to INTEGER: integer part of an optional fraction, NULL outside 32 bits.
VOTES_SQL = r"TRY_CAST(regexp_extract({x}, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER)"

# One row per record of each update envelope: decoded text fields and their position.
DECODED_UPDATES_CTE = r"""
msg AS (
    SELECT topic, "partition", "offset", "timestamp",
           CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
    FROM update_messages
),
env AS (
    SELECT * FROM msg WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.records') = 'ARRAY'
),
pos AS (
    SELECT topic, "partition", "offset", "timestamp", j,
           unnest(range(CAST(json_array_length(j, '$.records') AS BIGINT))) AS position
    FROM env
),
decoded_text AS (
    SELECT topic, "partition", "offset", "timestamp", CAST(position AS INTEGER) AS position,
           json_extract_string(j, '$.records[' || position || '].tconst') AS tconst,
           json_extract_string(j, '$.records[' || position || '].averageRating') AS rating_text,
           json_extract_string(j, '$.records[' || position || '].numVotes') AS votes_text,
           json_extract_string(j, '$.records[' || position || '].source_file') AS source_file
    FROM pos
),
decoded AS (
    SELECT topic, "partition", "offset", "timestamp", position, tconst,
           """ + RATING_SQL.format(x="rating_text") + r""" AS averageRating,
           """ + VOTES_SQL.format(x="votes_text") + r""" AS numVotes,
           source_file, rating_text
    FROM decoded_text
)"""

# Per title: mean rating over distinct baseline rows and largest vote count.
TITLE_RATINGS_CTE = r"""
rated AS (
    SELECT tconst,
           avg(""" + RATING_DEC_SQL.format(x="averageRating") + r""") AS rating,
           max(""" + VOTES_SQL.format(x="numVotes") + r""") AS votes
    FROM (SELECT DISTINCT * FROM title_ratings WHERE tconst IS NOT NULL)
    GROUP BY tconst
)"""

# Distinct (title, genre) pairs of the catalog.
TITLE_GENRES_CTE = r"""
tg AS (
    SELECT DISTINCT tconst, g AS genre
    FROM (SELECT tconst, unnest(string_split(genres, ',')) AS g FROM title_basics WHERE tconst IS NOT NULL)
    WHERE g <> '' AND g <> chr(92) || 'N'
)"""

DECADE_SQL = r"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}') THEN CAST({x} AS INTEGER) // 10 * 10 END)"
YEAR_SQL = r"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}') THEN CAST({x} AS INTEGER) END)"
