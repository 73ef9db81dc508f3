"""The tree of conversation beginnings against brute force, and its trie's search."""

import hashlib
import os
import random
from collections import Counter, defaultdict

from reelstream.llm.prefix_trie import ZFastTrie, conversation_tree


def brute_force(rows, ids=()):
    turns = defaultdict(list, {i: [] for i in ids})
    for r in rows:
        turns[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    paths = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items() if c is not None}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, m in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            saved[n[:d]] += (len(m) - 1) * len(n[-1][1]) if n else 0
    return sorted(((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n], hashlib.sha256(
        ",".join(map(str, sorted(c for c in m if len(paths[c]) == len(n)))).encode()).hexdigest()) for n, m in members.items()), key=str)


def test_tree_equals_brute_force(spark, odd_dir):
    turns = spark.read.parquet(os.path.join(odd_dir, "conversations.parquet"))
    # Made-up turns from two words, so that many conversations share beginnings of any length.
    rng = random.Random(5)
    rows = [(1000 + c, t, "user", rng.choice("ab")) for c in range(300) for t in range(rng.randrange(12))]
    rows += [(2000 + c, t, "user", "a") for c in range(3) for t in range(300)] + [(None, 0, "user", "a"), (2003, None, None, None)]
    turns = turns.unionByName(spark.createDataFrame(rows, turns.schema)).selectExpr("*", "1 as depth", "2 as node")
    ids = spark.createDataFrame([(3000,), (1000,)], "conv_id long")
    expected = brute_force(turns.collect(), ids=[3000])
    for trie_turns in (200_000, 50):  # one trie a task, many small ones
        assert sorted(map(tuple, conversation_tree(turns, ids, trie_turns).collect()), key=str) == expected
    assert conversation_tree(turns.where("false")).count() == 0


def test_exit_node_is_the_deepest_shared_one():
    rng = random.Random(3)
    trie, paths = ZFastTrie(), []
    for c in range(500):
        path = [0]
        for _ in range(rng.randrange(40)):
            path.append(hash((path[-1], rng.random() < 0.1)))
        trie.insert(path, [1] * (len(path) - 1), c)
        paths.append(path)
    for path in paths:
        assert trie.exit_node(path).path[:len(path)] == path and trie.exit_node(path).end == len(path) - 1
    # Made-up path that leaves a known one halfway.
    longest = max(paths, key=len)
    other = longest[:20] + [1, 2, 3]
    node = trie.exit_node(other)
    assert node.path[node.end] == other[node.end] and all(c.path[c.end] != other[c.end] for c in node.children.values() if c.end < len(other))
