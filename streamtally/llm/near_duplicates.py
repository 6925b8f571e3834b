"""Link documents of nearly equal wording with a MinHash forest and exact checks.

A document is the set of its five-word shingles.  Documents with equal sets
are one class from the start.  Every class has a MinHash signature, cut into
trees.  In each tree the signatures form a trie, and classes that share a node
there may be similar.  How deep a class looks for others depends on the crowd:
it starts at the shortest prefix and takes the longest if one of its nodes has too
many members.  Long prefixes match less often, so they are looked up in more
trees, as many as the wanted recall takes.

Classes that share a node are tied if their whole signatures agree well enough.
What hangs together by ties is then compared exactly, in blocks of bounded
size, so a large group is spread over many tasks and no pair is ever written out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from streamtally.llm.common import annotate, lower_words, small_side, stored
from streamtally.llm.hashing import prefix_sums, range_hashes
from streamtally.operators.components import few_tasks, linked_groups

SHINGLE = 5
SIMILARITY = 0.8
# Hashes in the shortest and longest prefix of a tree.
SHORTEST_PREFIX, LONGEST_PREFIX = 4, 8
# Probability that a pair at the similarity limit shares a node.
RECALL = 0.9995
# Standard deviations by which the signatures of a pair at the limit may understate it.
DEVIATIONS = 4
# Most members of a node that are compared at once, and the most classes and
# bytes of text in a block of exact comparisons.
CROWD = 512
BLOCK = 512
BLOCK_BYTES = 16 << 20


def trees_needed(length: int, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Trees in which a pair at ``similarity`` shares a prefix of ``length``
    hashes at least once with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** length))


SIGNATURE = StructType([StructField("shingles", BinaryType()), StructField("signature", BinaryType())])


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; all words are one
    run if there are fewer, and a text without words has none."""
    words = lower_words(text)
    if not words:
        return np.empty(0, np.uint64)
    joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(joined == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    return np.unique(range_hashes(prefix_sums(joined), starts[:len(starts) - size + 1], ends[size - 1:]))


def _signatures(texts: list[bytes | None], trees: int) -> list[dict]:
    """A digest of each text's shingles and, for each tree, the upper halves of its 32-bit MinHashes."""
    factors = np.random.default_rng(11).integers(0, 1 << 31, (trees * LONGEST_PREFIX, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    out = []
    for text in texts:
        found = shingles(text or b"")
        if not len(found):
            out.append({"shingles": None, "signature": None})
            continue
        low = (found >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(low), 1024):
            np.minimum(least, (low[at:at + 1024] * factors).min(axis=1), out=least)
        # Least values are small: their distinct bits are spread before the cut.
        short = (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)
        out.append({"shingles": hashlib.blake2b(found.tobytes(), digest_size=16).digest(), "signature": short.tobytes()})
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Consecutive rows with equal values in all but the last three columns, as
    lists of these three."""
    key, run = None, []
    for batch in batches:
        *keys, a, b, c = (column.to_pylist() for column in batch.columns)
        for found, *row in zip(zip(*keys), a, b, c):
            if found != key:
                if len(run) > 1:
                    yield run
                key, run = found, []
            run.append(row)
    if len(run) > 1:
        yield run


def _ties(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Tie every class to the first one of its run that it hangs together with by
    signatures that agree in a share of at least ``least``."""
    sets, ties = [], []

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), pa.array(ties, pa.binary())], names=["set", "tie"])

    for run in _runs(batches):
        values = np.frombuffer(b"".join(signature for *_, signature in run), np.uint16).reshape(len(run), -1)
        open_ = np.arange(len(run))
        while len(open_) > 1:
            # Everything that hangs together with the first open class.
            first, edge, open_ = run[open_[0]][1], open_[:1], open_[1:]
            while len(edge) and len(open_):
                at, edge = edge[0], edge[1:]
                near = (values[open_] == values[at]).mean(axis=1) >= least
                sets += [run[i][1] for i in open_[near]]
                ties += [first] * int(near.sum())
                edge, open_ = np.concatenate([edge, open_[near]]), open_[~near]
        if len(sets) > 10_000:
            yield found()
            sets, ties = [], []
    yield found()


def tied_classes(classes: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Pairs ``set, tie`` that join all classes which may be similar; ``classes`` has ``set, signature``."""
    least = similarity - DEVIATIONS * math.sqrt(
        similarity * (1 - similarity) / (LONGEST_PREFIX * trees_needed(LONGEST_PREFIX, similarity, recall)))
    signatures = classes.select("set", "signature")
    looking, most, found = signatures, math.inf, []
    for length in (SHORTEST_PREFIX, LONGEST_PREFIX):
        trees = F.sequence(F.lit(0), F.lit(trees_needed(length, similarity, recall) - 1))
        node = lambda tree: F.xxhash64(tree, F.substr("signature", tree * (2 * LONGEST_PREFIX) + 1, F.lit(2 * length)))
        inside = looking.select("set", F.explode(F.transform(trees, node)).alias("node"))
        sizes = inside.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        members = stored(few_tasks(inside.join(sizes, "node"), most), "forest-nodes")
        if length == LONGEST_PREFIX:
            # Here a crowd is compared in pairs of parts.
            found.append(members.withColumn("parts", F.ceil(F.col("n") / CROWD)))
            break
        found.append(members.where(F.col("n") <= CROWD).withColumn("parts", F.lit(1).cast("long")))
        crowded = members.where(F.col("n") > CROWD).select("set").distinct()
        n_crowded = crowded.count()
        if not n_crowded:
            break
        looking = stored(signatures.join(small_side(crowded, n_crowded), "set", "left_semi"), "crowded-classes")
        most = n_crowded * trees_needed(LONGEST_PREFIX, similarity, recall)
    near = (reduce(DataFrame.unionByName, found)
            .withColumn("part", F.pmod(F.xxhash64("set"), "parts"))
            .select("set", "node", "part", F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
            .join(signatures, "set")
            .select("node", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                    "part", "set", "signature"))
    return (near.repartition("node", "first", "second").sortWithinPartitions("node", "first", "second", "set")
            .mapInArrow(lambda batches: _ties(batches, least), "set binary, tie binary"))


def _links(left: list[np.ndarray], right: list[np.ndarray] | None, similarity: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` (or of ``left`` among themselves)
    are at least so similar; counts common members a slice of the shingles at a time."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    column = np.cumsum(np.concatenate([[0], every[1:] != every[:-1]]))
    # Shingles of one set only can't be common.
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    n = len(left)
    common = np.zeros((n, len(sets) - n if right else n), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part[:n] @ (part[n:] if right else part).T
    union = sizes[:n, None] + sizes[None, n:] - common if right else sizes[:, None] + sizes[None, :] - common
    linked = common >= similarity * union - 1e-6
    if not right:
        np.fill_diagonal(linked, False)
    return linked


def _compare(group: pa.Table, similarity: float) -> pa.Table:
    """Links within one block of classes, or between two."""
    members = {}
    for row in group.to_pylist():
        members.setdefault(row["set"], row)
    rows = sorted(members.values(), key=lambda r: (r["part"], r["set"]))
    a = sum(r["part"] == r["first"] for r in rows)
    inside = rows[0]["first"] == rows[0]["second"]
    sets = [shingles(r["text"]) for r in rows]
    copies = np.array([r["copies"] for r in rows])
    linked = np.zeros((len(rows), len(rows)), bool)
    if inside:
        linked = _links(sets, None, similarity)
    elif 0 < a < len(rows):
        linked[:a, a:] = _links(sets[:a], sets[a:], similarity)
        linked |= linked.T
    # Tie every class to the first of those it hangs together with here.
    root = np.full(len(rows), -1)
    for at in range(len(rows)):
        if root[at] < 0:
            root[at], edge = at, [at]
            while edge:
                new = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
                root[new] = at
                edge = new.tolist()
    return pa.table({"set": pa.array([r["set"] for r in rows], pa.binary()),
                     "tie": pa.array([rows[i]["set"] for i in root], pa.binary()),
                     "links": pa.array((linked @ copies).astype(np.int64))})


def _groups(ties: DataFrame) -> DataFrame:
    """``set, label`` of everything that hangs together by ``set, tie``."""
    return linked_groups(ties.select(F.explode(F.array("set", "tie")).alias("set"), "tie"), "set", "tie")


def link_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """Groups and links of every document.

    Returns one row for each input row: ``doc_id``, ``text_hash`` (xxhash64 of
    the text), ``class_id`` (the smallest id in its group of documents linked
    directly or through others), ``first`` (whether it stands for that group)
    and ``n_links`` (other documents whose shingle sets have a Jaccard
    similarity of at least ``similarity``, copies included).

    Texts without words link to nothing; a text of fewer than five words is
    one shingle.  Repeated rows are copies of each other, and all of them are
    ``first`` if one is.  A null id is the smallest.
    """
    trees = trees_needed(LONGEST_PREFIX, similarity)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                            F.col(text).cast("binary").alias("text"), F.octet_length(text).alias("size"))
    signed = stored(annotate(rows, "text", lambda texts: _signatures(texts, trees), SIGNATURE, ["doc_id", "text_hash", "size"])
                    .select("row.*", F.col("result.shingles").alias("set"), "result.signature"), "signatures")
    worded = signed.where(F.col("set").isNotNull())
    classes = stored(worded.groupBy("set").agg(
        F.min(F.struct("doc_id", "text_hash", "size")).alias("first"), F.count("*").alias("copies"),
        F.first("signature").alias("signature")), "classes")
    hanging = stored(_groups(tied_classes(classes, similarity)), "candidates")

    # Each pair of a candidate group's blocks is one task's work.
    members = hanging.join(classes.drop("signature"), "set").select("set", "label", "copies", "first.*")
    sizes = members.groupBy("label").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_BYTES)).alias("parts"))
    members = (members.drop("size").join(sizes, "label").withColumn("part", F.pmod(F.xxhash64("set"), "parts")))
    texts = rows.join(members, members.doc_id.eqNullSafe(rows.doc_id) & (members.text_hash == rows.text_hash)).select(
        "set", "label", "copies", "part", "text", F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
    paired = texts.select("set", "label", "copies", "part", "text", F.least("part", "other").alias("first"),
                          F.greatest("part", "other").alias("second"))
    compared = stored(paired.groupBy("label", "first", "second").applyInArrow(
        lambda group: _compare(group, similarity), "set binary, tie binary, links long"), "links")

    groups = _groups(compared.where("set != tie").select("set", "tie"))
    counts = compared.groupBy("set").agg(F.sum("links").alias("links"))
    found = (classes.drop("signature").join(groups, "set", "left").join(counts, "set", "left")
             .withColumn("label", F.coalesce("label", "set")))
    leaders = found.groupBy("label").agg(F.min("first").alias("leader"))
    per_set = found.join(leaders, "label").select(
        "set", "leader", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    leads = F.col("leader.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("leader.text_hash") == F.col("text_hash"))
    return signed.join(per_set, "set", "left").select(
        "doc_id", "text_hash",
        F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("class_id"),
        (F.col("set").isNull() | leads).alias("first"), F.coalesce("links", F.lit(0)).alias("n_links"))


def without_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group, with its columns unchanged; texts without words all stay."""
    kept = (link_documents(documents, doc_id, text, similarity).where("first")
            .groupBy("doc_id", "text_hash").agg(F.max("n_links").alias("n_links")))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
                            F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    same = Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0))
    return (rows.join(kept, rows.doc_id.eqNullSafe(kept.doc_id) & (rows.text_hash == kept.text_hash))
            .select("row", rows.doc_id, rows.text_hash, "n_links").withColumn("n", F.row_number().over(same))
            .where("n = 1 or n_links = 0").select("row.*"))
