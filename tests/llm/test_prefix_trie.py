"""The conversation trie against one built node by node."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def nodes(conversations: list[tuple]) -> Counter:
    """Every node of the trie, found by listing all prefixes of all conversations."""
    members, children = defaultdict(list), defaultdict(set)
    paths = [(c, tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or [])) for c, turns in conversations if c is not None]
    for c, path in paths:
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    leaves, saved = Counter(), Counter()
    for path, inside in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(inside) - 1) * len(path[-1][1]) if path else 0
    ends = defaultdict(list)
    for c, path in sorted(paths):
        ends[path].append(str(c))
    return Counter((min(inside), len(path), min(members[path[:-1]]) if path else None, len(inside), len(children[path]),
                    leaves[path], saved[path], hashlib.sha256(",".join(ends[path]).encode()).hexdigest())
                   for path, inside in members.items())


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    """Made-up conversations with few distinct turns, some of them long, many equal."""
    rnd = random.Random(4)
    turn = lambda: (rnd.choice(["user", "assistant"]), rnd.choice(["yes", "no", "é"]))
    rows = [(i, [turn() for _ in range(rnd.randint(0, 6))]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(1000, 1200)]
    deep = [turn() for _ in range(90)]
    rows += [(2000 + i, deep[:cut] + [turn()]) for i, cut in enumerate([8, 9, 15, 16, 17, 31, 32, 60, 89])] + [(2100, deep)]
    return [*rows, (3000, None), (3001, []), (None, deep), (3002, [None, (None, None)]), (3002, [("", "")]), (-5, deep[:16])]


def test_nodes_match_listing_all_prefixes(spark, conversations):
    random.Random(2).shuffle(conversations)
    data = spark.createDataFrame(conversations, SCHEMA).withColumns({"id": F.lit(1), "path": F.lit(2), "key": F.lit(3)})
    assert Counter(map(tuple, prefix_trie.prefix_trie(data).collect())) == nodes(conversations)


def test_shards_of_any_size_give_the_same_nodes(spark, conversations, monkeypatch):
    data = spark.createDataFrame(conversations, SCHEMA)
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", 40)
    # A parents table too large to be broadcast.
    monkeypatch.setattr(prefix_trie, "small_side", lambda table, rows: table)
    assert Counter(map(tuple, prefix_trie.prefix_trie(data).collect())) == nodes(conversations)


def test_tables_without_turns(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
    (root,) = prefix_trie.prefix_trie(spark.createDataFrame([(4, None), (2, [])], SCHEMA)).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())


def test_long_paths_are_not_padded_to_full_width():
    lengths = np.array([1] * 1000 + [3000])
    shard = prefix_trie.Shard(np.arange(1001), lengths, np.full(4000, b"x", "S16"), np.ones(4000, np.int32))
    assert [len(level["rows"]) for level in shard.levels[:9]] == [1001] * 8 + [1] and len(shard.levels) == 3000
