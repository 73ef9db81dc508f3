"""The tree of shared beginnings of conversations, built with z-fast tries.

Each task inserts its conversations into a z-fast trie: a trie whose edges hold whole runs of turns,
with every node hashed at one depth inside its edge, its handle. A conversation finds the edge where
it leaves the trie by a binary search over depths, with one hash look-up a step. The tries' edges are
then expanded into one row per depth, and Spark adds up rows of equal beginnings.
"""

import hashlib
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.llm.texts import kept

# Beginnings are compared by a polynomial hash of their turns modulo a prime; the base is an arbitrary number.
_PRIME = (1 << 127) - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F
_LOW = (1 << 64) - 1


def _beginnings(turns) -> list:
    """Hashes of a conversation's first 0, 1, 2, ... turns."""
    return list(accumulate(
        ((((t["a"] & _LOW) << 64) | (t["b"] & _LOW)) + 1 for t in turns), lambda p, h: (p * _BASE + h) % _PRIME, initial=0))


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that ends in the most binary zeros."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """An edge of the trie with the node below it: the turns from depth ``start`` to depth ``end``."""

    __slots__ = ("start", "end", "path", "lengths", "children", "ends", "members", "first", "below")

    def __init__(self, start, end, path, lengths):
        self.start, self.end, self.path, self.lengths = start, end, path, lengths
        self.children, self.ends, self.members, self.first, self.below = {}, 0, 0, None, 0


class ZFastTrie:
    def __init__(self):
        self.root = Node(-1, 0, [0], [])
        self.handles, self.size = {}, 0

    def _hash(self, node: Node) -> None:
        depth = two_fattest(node.start, node.end)
        self.handles[depth, node.path[depth]] = node

    def exit_node(self, path: list) -> Node:
        """The deepest node whose turns all begin ``path``."""
        found, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = two_fattest(low, high)
            node = self.handles.get((depth, path[depth]))
            if node is None:
                high = depth - 1
            elif node.end < len(path) and node.path[node.end] == path[node.end]:
                found, low = node, node.end
            else:  # the path leaves this node's edge behind its handle
                high = node.start
        return found

    def insert(self, path: list, lengths: list, conversation: int) -> None:
        """Adds a conversation, given the hashes of its beginnings and the lengths of its texts."""
        node, last = self.exit_node(path), len(path) - 1
        if node.end < last:
            child = node.children.get(path[node.end + 1])
            if child is None:
                child = Node(node.end, last, path, lengths)
                self.size += last - node.end
            else:
                low, high = node.end + 1, min(child.end, last)
                while low < high:  # how far the path follows the edge
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if child.path[middle] == path[middle] else (low, middle - 1)
                if low < child.end:
                    lower, child = child, Node(node.end, low, child.path, child.lengths)
                    del self.handles[two_fattest(lower.start, lower.end), lower.path[two_fattest(lower.start, lower.end)]]
                    lower.start = low
                    child.children[lower.path[low + 1]] = lower
                    self._hash(lower)
            node.children[path[node.end + 1]] = child
            self._hash(child)
            if child.end < last:
                leaf = Node(child.end, last, path, lengths)
                self.size += last - child.end
                child.children[path[child.end + 1]] = leaf
                self._hash(leaf)
                child = leaf
            node = child
        node.ends += 1
        node.first = conversation if node.first is None else min(node.first, conversation)

    def rows(self):
        """One row per depth of every edge: hash, depth, parent's hash, smallest conversation, members,
        members that end there, and the text lengths of all members' turns from there on."""
        order, stack = [], [self.root]
        while stack:
            node = stack.pop()
            order.append(node)
            stack.extend(node.children.values())
        for node in reversed(order):
            children = node.children.values()
            node.members = node.ends + sum(c.members for c in children)
            node.first = min(c for c in (node.first, *(c.first for c in children)) if c is not None)
            total = sum(c.below for c in children)
            for depth in range(node.end, node.start, -1):
                total += node.members * (node.lengths[depth - 1] if depth else 0)
                yield (node.path[depth], depth, node.path[depth - 1] if depth else None, node.first, node.members,
                       node.ends if depth == node.end else 0, total)
            node.below = total


_PART = "node binary, depth long, parent binary, conv_id long, n_convs long, n_ends long, text_below long"


def _key(beginning):
    return None if beginning is None else beginning.to_bytes(16, "big")


def _parts(trie: ZFastTrie, rows: int = 50_000):
    """The rows of a trie as Arrow batches."""
    columns = [[] for _ in range(7)]

    def batch():
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if i in (0, 2) else pa.int64()) for i, c in enumerate(columns)],
            [part.split()[0] for part in _PART.split(", ")])

    for node, depth, parent, *numbers in trie.rows():
        for column, value in zip(columns, (_key(node), depth, _key(parent), *numbers)):
            column.append(value)
        if len(columns[0]) == rows:
            yield batch()
            columns = [[] for _ in range(7)]
    yield batch()


def _tries(trie_turns: int):
    def build(batches):
        trie = None
        for batch in batches:
            trie = trie or ZFastTrie()
            for conversation, turns in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns"))):
                trie.insert(_beginnings(turns), [t["n"] for t in turns], conversation)
            if trie.size > trie_turns:
                yield from _parts(trie)
                trie = None
        if trie:
            yield from _parts(trie)
    return build


def _last_nodes(batches):
    """The node at which each conversation ends."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "node": pa.array(
            [_key(_beginnings(t)[-1]) for t in batch.column("turns").to_pylist()], pa.binary())})


def _digests(batches):
    """SHA-256 of each node's conversations, from rows sorted by node and conversation."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for key, conversation in zip(*(batch.column(c).to_pylist() for c in ("node", "conv_id"))):
            if key != node:
                if node is not None:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = key, hashlib.sha256(b"%d" % conversation)
            else:
                digest.update(b",%d" % conversation)
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "ends_sha256": pa.array(digests, pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def _shares(batches):
    """For every beginning of a conversation: its share in the distinct texts and leaves below."""
    for batch in batches:
        nodes, texts, leaves = [], [], []
        for turns, own, leaf in zip(*(batch.column(c).to_pylist() for c in ("turns", "own_depth", "leaf"))):
            lengths = [0, *(t["n"] for t in turns)]
            nodes += map(_key, _beginnings(turns))
            texts += list(accumulate(n if d >= own else 0 for d, n in reversed(list(enumerate(lengths)))))[::-1]
            leaves += [leaf] * len(lengths)
        yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.binary()), "distinct_text": pa.array(texts, pa.int64()),
                                          "leaves": pa.array(leaves, pa.int64())})


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, trie_turns: int = 200_000) -> DataFrame:
    """The tree of distinct beginnings of all conversations, one row per node.

    ``turns`` has the columns conv_id, turn, role and text; ``conversations`` may add ids without turns.
    Turns are taken by number (null first), equal numbers by role and text. A node is a distinct
    sequence of (role, text) that begins some conversation; the root is the empty one.

    Returns conv_id (the smallest conversation that begins like this), depth (turns), parent_conv_id
    (null at the root), n_convs, n_children, n_leaves (nodes without children at or below the node),
    saved_tokens (characters that needn't be processed again below it: for each node, its last text
    for all its conversations but one) and ends_sha256 (of the conversations that end there, as
    decimal ids in numeric order, joined by commas).

    Null roles and texts count as empty, rows without conv_id are left out, a repeated row is a turn of
    its own, and an empty table gives no rows. Texts of any length are compared whole, by 128-bit
    hashes. A trie is sent on when it holds about ``trie_turns`` turns, which bounds a task's memory;
    so a beginning that many conversations share leaves each task as a single row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("start"), F.xxhash64(F.lit(1), role, text).alias("a"),
                    F.xxhash64(F.lit(2), role, text).alias("b"), F.char_length(text).alias("n"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    # collect_list leaves out the nulls of conversations without turns.
    paths = kept(rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        F.col("conv_id").cast("long"), F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["n"].alias("n"))).alias("turns")),
        "conversation-paths")

    nodes = kept(paths.mapInArrow(_tries(trie_turns), _PART).groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_ends", "text_below")]), "conversation-nodes")
    # A conversation is the smallest one from some depth on. There it stands for the nodes on its way,
    # so that each node's text and each leaf is counted once.
    stands_for = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("own_depth"), F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf"))
    shares = paths.join(stands_for, "conv_id").mapInArrow(_shares, "node binary, distinct_text long, leaves long")
    children = nodes.where("depth > 0").select(F.col("parent").alias("node"), F.lit(0).alias("distinct_text"), F.lit(0).alias("leaves"), F.lit(1).alias("children"))
    sums = shares.withColumn("children", F.lit(0)).unionByName(children).groupBy("node").agg(
        F.sum("distinct_text").alias("distinct_text"), F.sum("leaves").alias("n_leaves"), F.sum("children").alias("n_children"))
    digests = paths.mapInArrow(_last_nodes, "conv_id long, node binary").repartition("node").sortWithinPartitions(
        "node", "conv_id").mapInArrow(_digests, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(digests, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("text_below") - F.col("distinct_text")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
