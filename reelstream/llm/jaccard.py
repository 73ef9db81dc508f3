"""Near-duplicate classes: an exact Jaccard join of word shingles through parity sketches.

A parity sketch has one bit for each place that shingles hash to, and every shingle flips its bit. Two
sets whose symmetric difference has d shingles have sketches that differ in at most d bits, so if a
sketch is cut into more than d segments, some segment is equal in both. Sets within the wanted
similarity differ by a known share of their size at most; that fixes the number of segments for each
band of sizes, and equal segments find every pair that can link.
"""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstream.llm.texts import WHITE_SPACE, kept, mix, word_hashes
from reelstream.operators.graph import components

# Sizes of a band: from one bound up to the next. Sets that reach near the next bound join that band too.
_BAND = 1.5
# Bits of the sketch that stands for a whole set.
_WHOLE = 1024
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of so many words; a shorter text is one run."""
    hashes = word_hashes((text or b"").translate(WHITE_SPACE))[:, 0]
    if not len(hashes):
        return hashes
    n = min(words, len(hashes))
    runs = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        runs = runs * _FACTOR + hashes[i:len(hashes) - n + 1 + i]
    return np.unique(mix(runs + np.uint64(n)))


def band_starts() -> np.ndarray:
    """First sizes of the bands."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * _BAND)))
    return np.array(starts)


def sketch_keys(shingles: np.ndarray, percent: int, starts: np.ndarray):
    """A hash for each band, segment number and segment content of the set's parity sketches, and how
    many keys of its band the set can spare.

    A segment has 2**32 bits. Its content is digested as the XOR of one random word for each set bit,
    which is the XOR over its shingles, as a bit flipped twice cancels out.

    Segments that hold few shingles, or only those of a common template, would match unrelated sets, so
    there are more segments than the bound needs. Small sets use all pairs or triples of segments, one
    of which still matches. Larger sets can spare the surplus: sets that link agree in more keys than that.
    """
    size, keys, spares = len(shingles), [], []
    band = int(np.searchsorted(starts, size, side="right")) - 1
    for b in (band, band + 1):
        start, end = int(starts[b]), int(starts[b + 1])
        if b > band and size * 100 < start * percent:
            break  # too small for any set of the next band
        # The difference of linked sets is at most (1 - J) / (1 + J) of their sizes' sum.
        most = (2 * end - 2) * (100 - percent) // (100 + percent)
        if not most:
            continue  # only equal sets link
        together = 3 if most <= 3 else 2 if most <= 10 else 1
        spare = together - 1 if together > 1 else 2 + most // 4
        n = most + 1 + spare
        # Shingles are sorted, so those of a segment lie side by side.
        segment = ((shingles >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
        held = np.bincount(segment.astype(np.int64), minlength=n)
        content = np.zeros(n, np.uint64)
        full = np.flatnonzero(held)
        content[full] = np.bitwise_xor.reduceat(mix(shingles), (np.cumsum(held) - held)[full])
        content = mix(content ^ mix(np.arange(n, dtype=np.uint64) + np.uint64(b << 40)))
        if together > 1:
            chosen = np.array(list(itertools.combinations(range(n), together)))
            content = mix(content[chosen].sum(axis=1, dtype=np.uint64))
        keys.append(content)
        spares.append(np.full(len(content), spare if together == 1 else 0, np.int32))
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    return np.concatenate(keys).view(np.int64), np.concatenate(spares)


def _whole_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity sketch of a whole set, in so many bits that most unlike pairs differ too much."""
    parity = np.bincount((shingles & np.uint64(_WHOLE - 1)).astype(np.int64), minlength=_WHOLE) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set hashes whose shingle sets are similar enough."""
    def verify(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4,
                    percent: int = 85) -> DataFrame:
    """(id, n_shingles, component_id) of every row, where similar texts share a component.

    A text's set holds its distinct runs of ``words`` words (A-Z lower-cased, split at ASCII white
    space); a shorter text is one run. Texts link if their sets' intersection is at least ``percent``
    of the union. component_id is the smallest id that links lead to. Null, empty and blank texts have
    no set and link with nothing. Rows with equal ids are separate rows.

    Equal sets count as one node from the start. Each node gives up its most frequent keys, as many as it
    can spare: of the keys that two linked nodes share, both keep the rarest. Nodes that still share a segment of their sketches are
    compared in two rounds: first each with the most central node of the segment, which joins large
    groups of near copies without listing their pairs; then, wherever a segment still has nodes of
    different components, all pairs across those whose whole sketches are close enough.
    """
    starts = band_starts()

    def node_of(shingles):
        return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None

    def measured(batches):
        for batch in batches:
            found = [shingle_set(v, words) for v in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "row": batch.column("row"), "n_shingles": pa.array([len(s) for s in found], pa.int64()),
                "node": pa.array([node_of(s) for s in found], pa.int64())})

    def sketch(batches):
        for batch in batches:
            nodes, keys, spares, seen = [], [], [], set()
            for value in batch.column("text").to_pylist():
                shingles = shingle_set(value, words)
                node = node_of(shingles)
                if node is not None and node not in seen:
                    own = sketch_keys(shingles, percent, starts)
                    nodes.append(node)
                    keys.append(own[0])
                    spares.append(own[1])
                    seen.add(node)
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(nodes, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64())),
                "spares": pa.array(spares, pa.list_(pa.int32()))})

    def shingled(batches):
        for batch in batches:
            found = [shingle_set(v, words) for v in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("node"), "shingles": pa.array([s.tobytes() for s in found], pa.binary()),
                "size": pa.array([len(s) for s in found], pa.int64()),
                "bits": pa.array([_whole_sketch(s) for s in found], pa.list_(pa.int64()))})

    rows = docs.select(F.col(id).alias("id"), F.xxhash64(id, text).alias("row"), F.col(text).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketched = kept(rows.mapInArrow(measured, f"id {kind}, row long, n_shingles long, node long"), "sketches")
    # Keys take about as much room as the texts, so they go straight into the grouping and are never written as a table.
    sketches = rows.select("text").mapInArrow(sketch, "node long, keys array<long>, spares array<int>")

    segment = Window.partitionBy("key")
    frequent_first = Window.partitionBy("node", "spare").orderBy(F.desc("together"), "key")
    shared = kept(
        sketches.select("node", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("spares").alias("spare"))))
        .select("key", "node", "spare", F.min("node").over(segment).alias("low"), F.max("node").over(segment).alias("high"),
                F.count("*").over(segment).alias("together"))
        .where("low != high").withColumn("place", F.row_number().over(frequent_first)).where("place > spare")
        .select("key", "node", "together"), "segments")
    # One text for each node that has to be compared.
    chosen = sketched.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("row").alias("row"))
    sets = kept(rows.join(chosen, "row").dropDuplicates(["node"]).select("node", "text").mapInArrow(
        shingled, "node long, shingles binary, size long, bits array<long>"), "shingles")

    # The hub of a segment is its most central node: the one that meets others most often.
    central = shared.groupBy("node").agg(F.sum("together").alias("meetings"))
    hubs = kept(shared.join(central, "node").select(
        "key", "node", F.max(F.struct("meetings", "node")).over(segment)["node"].alias("hub")).where("node != hub"), "hubs")
    links = kept(_linked(hubs.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), sets, percent), "links")
    joined = components(links)

    # Whole sketches are compared inside the join, so only pairs that may link leave it.
    left = hubs.join(joined, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    left = left.select("*", F.min("component").over(segment).alias("low"), F.max("component").over(segment).alias("high")
                       ).where("low != high").select("key", "node", "component")
    left = left.join(sets.select("node", "size", *[F.col("bits")[i].alias(f"bits{i}") for i in range(_WHOLE // 64)]), "node")
    right = left.select([F.col(c).alias(c if c == "key" else f"other_{c}") for c in left.columns])
    differing = sum((F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"other_bits{i}"))) for i in range(_WHOLE // 64)), F.lit(0))
    across = left.join(right, "key").where(
        F.expr("node < other_node and component != other_component")
        & (100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size"))
        & ((100 + percent) * differing <= (100 - percent) * (F.col("size") + F.col("other_size")))
    ).select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    joined = components(links.unionByName(_linked(across, sets, percent)))

    members = sketched.join(joined, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = members.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
