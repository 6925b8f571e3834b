"""The trie of conversation openings, with what sharing them saves.

Conversations that begin with the same turns share a path of nodes from the
root.  A model that keeps what it computed for a node reads its turn once
instead of once for each conversation; ``saved_tokens`` counts that.

Each conversation becomes a path of turn digests.  Paths are dealt to shards by
ranges, so most nodes lie in one shard whole.  A shard writes its paths into
padded matrices of turn ids and sorts their rows.  A node then starts at every
row that differs from the one above in its column or an earlier one, and the
rows up to the next start are its members.  Only the nodes on a shard's first
and last path can go on in other shards; these are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, LongType, StringType, StructField, StructType

from streamtally.llm.common import small_side, stored

DIGEST_BYTES = 16
# Turns and conversations that a shard holds on average.
SHARD_TURNS = 2_000_000
# Columns of the first matrix of a shard; each further one is twice as wide and
# holds only the rows that reach it, so padding never exceeds the turns by much.
FIRST_COLUMNS = 8
NO_ENDS = hashlib.sha256(b"").hexdigest()

FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def _schema(names: str, **types: DataType) -> StructType:
    """Columns of whole numbers, except for those with another type given."""
    return StructType([StructField(name, types.get(name, LongType())) for name in names.split()])


PATH = _schema("id path chars", path=BinaryType(), chars=ArrayType(IntegerType()))
# ``key`` names a node that may go on in other shards.  It is null for all
# others, whose ``ends`` are a digest already.
PART = _schema(f"depth conv_id parent_conv_id parent_key {' '.join(FIGURES)} ends key chars first_end",
               parent_key=BinaryType(), ends=StringType(), key=BinaryType())
EDGE_PART = _schema(f"key parent_key depth conv_id {' '.join(FIGURES)} chars", key=BinaryType(), parent_key=BinaryType())
EDGE = _schema(f"key depth conv_id parent_conv_id {' '.join(FIGURES)}", key=BinaryType())


def conversation_paths(conversations: DataFrame, conversation: str, turns: str) -> DataFrame:
    """``id``, ``path`` (the digests of the turns, joined) and ``chars`` (of each turn's text)."""
    def digest(turn):
        role, text = F.coalesce(turn.role, F.lit("")), F.coalesce(turn.text, F.lit(""))
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST_BYTES)

    return conversations.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("id"),
        F.coalesce(F.unhex(F.array_join(F.transform(turns, digest), "")), F.lit(b"")).alias("path"),
        F.coalesce(F.transform(turns, lambda t: F.length(F.coalesce(t.text, F.lit("")))),
                   F.array().cast("array<int>")).alias("chars"))


def digest_of(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


class Shard:
    """The nodes of the conversations in one range of paths.

    ``order`` lists the conversations by path, then id.  Each level holds the
    nodes of one depth as runs of rows; rows refer to places in that order.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, digests: np.ndarray, chars: np.ndarray):
        self.digests, self.chars, self.lengths = digests, chars, lengths
        self.first = np.cumsum(lengths) - lengths
        self.order = np.argsort(ids, kind="stable")
        # Numbers from 1 in the order of the digests; 0 pads short paths.
        self.turns = np.unique(digests, return_inverse=True)[1].astype(np.int32) + 1
        blocks = list(self._sorted_blocks())
        self.ids, self.lengths = ids[self.order], lengths[self.order]
        self.levels = [level for block in blocks for level in self._levels(*block)]

    def _sorted_blocks(self) -> Iterator[tuple]:
        """Sort the rows, a block of columns at a time; yields its first column,
        its rows, which of its cells hold a turn and where nodes start."""
        group = np.zeros(len(self.order), np.int64)
        low, longest = 0, int(self.lengths.max())
        while low < longest:
            columns = np.arange(low, min(longest, max(FIRST_COLUMNS, 2 * low)))
            rows = np.flatnonzero(self.lengths[self.order] >= low)
            chosen = self.order[rows]
            filled = self.lengths[chosen][:, None] > columns
            cells = np.zeros(filled.shape, np.int32)
            cells[filled] = self.turns[(self.first[chosen][:, None] + columns)[filled]]
            ranked = np.lexsort((*cells.T[::-1], group[rows]))
            self.order[rows], cells = chosen[ranked], cells[ranked]
            new = np.ones(cells.shape, bool)
            new[1:] = cells[1:] != cells[:-1]
            new[1:, 0] |= np.diff(group[rows]) > 0
            np.logical_or.accumulate(new, axis=1, out=new)
            group[rows] = np.cumsum(new[:, -1])
            yield low, rows, cells > 0, new
            low = int(columns[-1]) + 1

    def _levels(self, low: int, rows: np.ndarray, filled: np.ndarray, new: np.ndarray) -> Iterator[dict]:
        for column in range(new.shape[1]):
            start = np.flatnonzero(new[:, column])
            size = np.diff(start, append=len(rows))
            edge = np.where(start + size == len(rows), 2 * (rows[-1] == len(self.order) - 1), 0)
            edge[0] = 1 if rows[0] == 0 else edge[0]
            yield {"depth": low + column + 1, "rows": rows, "start": start, "size": size, "real": filled[start, column],
                   "edge": edge, "conv": np.minimum.reduceat(self.ids[rows], start)}

    def parts(self) -> Iterator[pa.RecordBatch]:
        """What is known of every node, the deepest first, in the columns of :data:`PART`."""
        n = len(self.order)
        keys = [self._keys(row) for row in (self.order[0], self.order[-1])]
        above, above_edge = np.zeros(n, np.int64), np.ones(n, np.int8)
        for level in self.levels:
            place = level["rows"][level["start"]]
            level["parent"], level["parent_edge"] = above[place], above_edge[place]
            above[level["rows"]] = np.repeat(level["conv"], level["size"])
            above_edge[level["rows"]] = np.repeat(level["edge"], level["size"])
        # Per row: nodes one level deeper that start there, and leaves and savings of all deeper ones.
        kids, leaves, saved = (np.zeros(n, np.int64) for _ in range(3))
        for level in reversed(self.levels):
            rows, start, real, depth = level["rows"], level["start"], level["real"], level["depth"]
            place = rows[start]
            chars = np.zeros(len(start), np.int64)
            chars[real] = self.chars[self.first[self.order[place[real]]] + depth - 1]
            children = np.add.reduceat(kids[rows], start)
            inner = real & (level["edge"] == 0)
            leaves[place[inner & (children == 0)]] += 1
            saved[place[inner]] += ((level["size"] - 1) * chars)[inner]
            figures = [level["size"], children, np.add.reduceat(leaves[rows], start), np.add.reduceat(saved[rows], start)]
            kids[rows] = 0
            kids[place[inner]] = 1
            ended = np.add.reduceat(self.lengths[rows] == depth, start, dtype=np.int64)
            yield from self._batches(keys, level, figures, chars, ended)
        figures = [np.array([x]) for x in (n, kids.sum(), leaves.sum(), saved.sum())]
        none = np.zeros(1, np.int64)
        root = {"depth": 0, "rows": np.arange(n), "start": none, "real": none == 0, "edge": none + 1,
                "conv": self.ids.min(keepdims=True), "parent": none, "parent_edge": none}
        yield from self._batches(keys, root, figures, none, np.array([(self.lengths == 0).sum()]))

    def _keys(self, row: int) -> list[bytes]:
        """A key for each node on the path of a conversation."""
        running = hashlib.sha256()
        keys = [running.digest()]
        path = self.digests[self.first[row]:][:np.append(self.first, len(self.digests))[row + 1] - self.first[row]]
        for turn in path.tolist():
            running.update(turn.ljust(DIGEST_BYTES, b"\0"))
            keys.append(running.digest())
        return keys

    def _batches(self, keys: list, level: dict, figures: list, chars: np.ndarray, ended: np.ndarray) -> Iterator[pa.RecordBatch]:
        at = np.flatnonzero(level["real"])
        depth, edge, parent_edge = level["depth"], level["edge"][at], level["parent_edge"][at]
        ends, first_ends = [], []
        for start, count, on_edge in zip(level["start"][at].tolist(), ended[at].tolist(), edge.tolist()):
            ids = self.ids[level["rows"][start:start + count]]
            first_ends.append(int(ids[0]) if count else None)
            if on_edge:
                ends.append(",".join(map(str, ids.tolist())))
            else:
                ends.append(digest_of(ids) if count else NO_ENDS)
        parent_keys = [keys[e - 1][depth - 1] if e and depth else None for e in parent_edge.tolist()]
        columns = [np.full(len(at), depth), level["conv"][at],
                   pa.array(level["parent"][at], mask=(parent_edge > 0) | (depth == 0)), parent_keys,
                   *(f[at] for f in figures), ends, [keys[e - 1][depth] if e else None for e in edge.tolist()], chars[at], first_ends]
        schema = to_arrow_schema(PART)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _shard_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches, to_arrow_schema(PATH))
    if not len(table):
        return
    ids, paths, chars = (table.column(i).combine_chunks() for i in range(3))
    ids, flat = ids.to_numpy(), chars.flatten().to_numpy()
    lengths = pa.compute.list_value_length(chars).to_numpy().astype(np.int64)
    digests = np.frombuffer(b"".join(paths.to_pylist()), f"S{DIGEST_BYTES}")
    del table, paths, chars
    yield from Shard(ids, lengths, digests, flat).parts()


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each key, which arrive sorted in pieces of text."""
    current, running = None, None
    found = lambda: pa.RecordBatch.from_pydict({"key": [current], "ends_sha256": [running.hexdigest()]})
    for batch in batches:
        for key, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if key == current:
                running.update(b",")
            else:
                if running:
                    yield found()
                current, running = key, hashlib.sha256()
            running.update(ends.encode())
    if running:
        yield found()


def _edge_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the figures of the nodes that lie on the edges of shards."""
    table = pa.Table.from_batches(batches, to_arrow_schema(EDGE_PART))
    if not len(table):
        return
    table = table.sort_by([("depth", "ascending")])
    keys, parent_keys = (table.column(c).to_pylist() for c in ("key", "parent_key"))
    depth, conv, n_convs, children, inner_leaves, inner_saved, chars = (
        table.column(c).to_numpy().copy() for c in table.column_names[2:])
    place = {key: i for i, key in enumerate(keys)}
    parent = np.array([place.get(key, -1) for key in parent_keys])
    np.add.at(children, parent[1:], 1)
    leaves, saved = (children == 0).astype(np.int64), (n_convs - 1) * chars
    level = np.searchsorted(depth, np.arange(depth[-1] + 2))
    for start, end in zip(level[-2:0:-1], level[:1:-1]):
        for figure in (leaves, saved):
            np.add.at(figure, parent[start:end], figure[start:end])
    out = to_arrow_schema(EDGE)
    columns = [keys, depth, conv, pa.array(conv[parent], mask=parent < 0), n_convs, children, leaves + inner_leaves, saved + inner_saved]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, out.types)], schema=out)


def prefix_trie(conversations: DataFrame, conversation: str = "conv_id", turns: str = "turns") -> DataFrame:
    """Every distinct opening of the conversations, as the nodes of a trie.

    ``turns`` is an array of structs with ``role`` and ``text``; null arrays
    are empty, and so are null roles and texts.  Rows with a null id are left
    out; rows with equal ids count one by one.  A table without conversations
    has no nodes.  Returns per node:

    * ``conv_id``: the smallest member, a conversation that starts with it
    * ``depth`` in turns, from the root (0), which all conversations share
    * ``parent_conv_id``: the parent's ``conv_id``
    * ``n_convs``: its members, and ``n_children``
    * ``n_leaves``: nodes without children at or below it
    * ``saved_tokens``: characters that need not be read again at or below it
    * ``ends_sha256``: digest of the ids of members that end here, ascending and joined by commas

    A task holds about :data:`SHARD_TURNS` turns, as 20 bytes each.  Conversations
    of equal turns are split over tasks too, by their ids.  One task puts
    together the nodes on the edges of shards, two paths for each.
    """
    spark = conversations.sparkSession
    paths = stored(conversation_paths(conversations, conversation, turns), "conversation-paths")
    size = paths.agg(F.coalesce(F.sum(F.size("chars") + 1), F.lit(0))).first()[0]
    shards = max(spark.sparkContext.defaultParallelism, -(-size // SHARD_TURNS))
    parts = stored(paths.repartitionByRange(shards, "path", "id").mapInArrow(_shard_parts, PART), "trie-parts")

    on_edge = parts.where("key is not null")
    ends = (on_edge.where("first_end is not null").select("key", "first_end", "ends")
            .repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends")
            .mapInArrow(_joined_ends, "key binary, ends_sha256 string"))
    whole = (on_edge.groupBy("key", "parent_key", "depth")
             .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in FIGURES], F.max("chars").alias("chars"))
             .repartition(1).mapInArrow(_edge_tree, EDGE))
    edges = stored(whole.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))),
                   "trie-edges")

    inner = parts.where("key is null").withColumnRenamed("ends", "ends_sha256")
    parents = small_side(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")), edges.count())
    below_edge = (inner.where("parent_key is not null").join(parents, "parent_key")
                  .withColumn("parent_conv_id", F.col("above")))
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    return (inner.where("parent_key is null").select(*columns)
            .unionByName(below_edge.select(*columns)).unionByName(edges.select(*columns)))
