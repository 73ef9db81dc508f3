"""Shared helpers: texts as word hashes, tables kept between jobs, bounded samples."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.session import fresh_path

_BLOCK = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
# One random 64-bit value for each byte value.
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 64, 256, dtype=np.uint64)


def folding(separators) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and turns separators into spaces."""
    table = bytearray(range(256))
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for byte in separators:
        table[byte] = 32
    return bytes(table)


# Words end at ASCII white space only.
WHITE_SPACE = folding([*range(0x09, 0x0E)])
# Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = folding(
    [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def blocks(data: bytes, size: int = _BLOCK):
    """Cuts folded bytes at spaces into blocks of about ``size``, so long texts need little memory."""
    start = 0
    while len(data) - start > size:
        cut = data.find(b" ", start + size)
        if cut < 0:
            break
        yield data[start:cut]
        start = cut
    yield data[start:]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown(n: int):
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for i, base in enumerate((_STEP, _BACK)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[i] = np.cumprod(p, dtype=np.uint64)
    return _powers


def word_hashes(data: bytes, heads=()) -> np.ndarray:
    """64-bit hashes of the space-separated words of folded bytes, one row per word.

    The first column hashes the whole word; each number in ``heads`` adds a column that hashes
    the word's first so many bytes. All words of a block are hashed at once, from running sums
    of a polynomial over its bytes.
    """
    out = []
    for block in blocks(data):
        b = np.frombuffer(block, np.uint8)
        inside = np.zeros(len(b) + 2, np.int8)
        inside[1:-1] = b != 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        power, back = _grown(len(b) + 1)
        sums = np.zeros(len(b) + 1, np.uint64)
        np.cumsum(_BYTES[b] * power[:len(b)], out=sums[1:])
        columns = [mix((sums[np.minimum(starts + h, ends) if h else ends] - sums[starts]) * back[starts]
                       + np.uint64(h)) for h in (0, *heads)]
        out.append(np.stack(columns, axis=1))
    return np.concatenate(out)


def kept(df: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared folder and read back: computed once, safe if executors are lost."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Lets Python tasks of this session take at most ``rows`` texts at once, since texts can be long.

    This lowers the session's ``spark.sql.execution.arrow.maxRecordsPerBatch``; a lower setting stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    if now <= 0 or now > rows:
        spark.conf.set(setting, rows)


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of the frame (all, if fewer), chosen by a hash of ``key``."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(share * 1_000_000))


def struct_of(df: DataFrame, columns):
    """The named columns as one struct, so that they can't clash with columns added beside them."""
    return F.struct(*[df[f"`{c}`"] for c in columns])
