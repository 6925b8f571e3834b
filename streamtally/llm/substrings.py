"""Remove long strings that already occurred earlier in the corpus.

Every 100-byte string of every document takes part, wherever it starts, as a
suffix cut at that length.  Of suffixes that are equal within one batch of
documents all but the first are marked at once.  The others are dealt to
buckets by the smallest hash among the 16-byte strings inside them, so equal
suffixes meet in one bucket and neighbours mostly travel together as one piece
of text.  Very common 16-byte strings only count where a suffix has no other,
so a line that many documents share does not bring them all to one bucket.  A
bucket is read bit by bit and holds each distinct suffix once.  All suffixes
but the first in document order are marked, and the bytes under marked
suffixes are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.hashing import prefix_sums, range_hashes

LENGTH = 100
ANCHOR = 16
# Bytes of documents cut into pieces at once, and about how many bytes of
# pieces (each byte is in three or four) a bucket gets.
BATCH_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
COPIES = 3.3
# A string that occurs more often is common: its surroundings alone would fill
# a bucket.  Occurrences are estimated from one in SAMPLED positions.
OFTEN = 1 << 15
SAMPLED = 512
# Most common strings that tasks know of, the most frequent ones.
KNOWN_COMMON = 1 << 17

PIECE = np.dtype([("doc", "<i8"), ("text", "<i8"), ("start", "<i4"), ("size", "<i4")])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:size - width], values[width - size:]) if size < width else values


def _by_byte(heads: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: like bytes together pack better."""
    return heads.view(np.uint8).reshape(-1, PIECE.itemsize).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(PIECE.itemsize, -1).T).view(PIECE).ravel()


def _part(runs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs of those suffixes that are chosen."""
    counts = runs["size"].astype(np.int64) - LENGTH + 1
    begins = np.cumsum(counts) - counts
    edge = np.ones(len(chosen), bool)
    edge[1:] = chosen[1:] != chosen[:-1]
    edge[begins] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(chosen))
    starts, ends = starts[chosen[starts]], ends[chosen[starts]]
    owner = np.searchsorted(begins, starts, side="right") - 1
    out = runs[owner]
    out["start"] += (starts - begins[owner]).astype(np.int32)
    out["size"] = ends - starts + LENGTH - 1
    return out


def _again(hashes: np.ndarray) -> np.ndarray:
    """Which suffixes equal an earlier one."""
    by_hash = np.argsort(hashes)
    ordered = hashes[by_hash]
    groups = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    again = np.ones(len(hashes), bool)
    again[np.minimum.reduceat(by_hash, groups)] = False
    return again


def _in_order(runs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs and the hashes of their suffixes in document order, each place once."""
    counts = runs["size"].astype(np.int64) - LENGTH + 1
    begins = np.cumsum(counts) - counts
    order = np.lexsort((runs["start"], runs["text"], runs["doc"]))
    runs, counts, begins = runs[order], counts[order], begins[order]
    # Repeated rows bring the same places again: a run goes on where the last one ended.
    new = (runs["doc"][1:] != runs["doc"][:-1]) | (runs["text"][1:] != runs["text"][:-1])
    base = np.append(0, np.cumsum(new)) << 32
    upto = np.append(0, np.maximum.accumulate(base + runs["start"] + counts)[:-1])
    seen = np.clip(upto - base - runs["start"], 0, counts)
    runs["start"] += seen.astype(np.int32)
    runs["size"] -= seen.astype(np.int32)
    left = counts > seen
    runs, begins, counts = runs[left], (begins + seen)[left], (counts - seen)[left]
    at = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return runs, hashes[at]


def _suffix_hashes(runs: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Hashes of all suffixes of the runs, whose bytes follow each other in
    ``data``, computed a part of it at a time."""
    upto = np.cumsum(runs["size"], dtype=np.int64)
    out, first = [np.empty(0, np.uint64)], 0
    while first < len(runs):
        base = upto[first] - runs["size"][first]
        last = max(first + 1, int(np.searchsorted(upto, base + BATCH_BYTES // 4, side="right")))
        sizes = runs["size"][first:last].astype(np.int64)
        counts = sizes - LENGTH + 1
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        out.append(range_hashes(prefix_sums(data[base:upto[last - 1]]), at, at + LENGTH))
        first = last
    return np.concatenate(out)


def _pieces(docs: list[tuple[int, int, bytes]], buckets: int,
            common: np.ndarray) -> Iterator[tuple[int, bytes, bytes | None]]:
    """Cut documents ``(id, text hash, text)`` into runs of suffixes with one
    anchor; yields each bucket's pieces and their text.

    Suffixes that occurred earlier among these documents are left out; their
    runs come first, without text.
    """
    docs = [(*key, text) for key, text in sorted({d[:2]: d[2] for d in docs if len(d[2]) >= LENGTH}.items())]
    if not docs:
        return
    pack = zstandard.ZstdCompressor(level=5).compress
    data = np.frombuffer(b"".join(text for *_, text in docs), np.uint8)
    whole = np.zeros(len(docs), PIECE)
    whole["doc"], whole["text"] = [d[0] for d in docs], [d[1] for d in docs]
    whole["size"] = sizes = np.array([len(text) for *_, text in docs])
    begins = np.cumsum(sizes) - sizes
    again = _again(_suffix_hashes(whole, data))
    if again.any():
        yield docs[0][0] % buckets, pack(_by_byte(_part(whole, again))), None
    # Suffixes that would run into the next document are not fresh either.
    counts = sizes - LENGTH + 1
    fresh = np.zeros(len(data) - LENGTH + 1, bool)
    fresh[np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())] = ~again
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = range_hashes(prefix_sums(data), at, at + ANCHOR)
    if len(common):
        found = common[np.minimum(np.searchsorted(common, anchors), len(common) - 1)] == anchors
        anchors = (anchors >> np.uint64(1)) | (found.astype(np.uint64) << np.uint64(63))
    anchors = _sliding_min(anchors, LENGTH - ANCHOR + 1)
    # A new piece starts with each document, each new anchor and after marked suffixes.
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (fresh[1:] != fresh[:-1])
    new[begins] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(anchors))
    starts, ends = starts[fresh[starts]], ends[fresh[starts]]
    owner, lengths = np.searchsorted(begins, starts, side="right") - 1, ends - starts + LENGTH - 1
    bucket = (anchors[starts] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, starts, owner, lengths = bucket[order], starts[order], owner[order], lengths[order]
    heads = whole[owner]
    heads["start"], heads["size"] = starts - begins[owner], lengths
    upto = np.cumsum(lengths)
    cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
    for a, b in zip(cuts[:-1], cuts[1:]):
        base = upto[a] - lengths[a]
        where = np.repeat(starts[a:b] - (upto[a:b] - lengths[a:b] - base), lengths[a:b]) + np.arange(upto[b - 1] - base)
        yield int(bucket[a]), pack(_by_byte(heads[a:b])), pack(data[where].tobytes())


def _deal(batches: Iterator[pa.RecordBatch], buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    def packed(docs: list) -> pa.RecordBatch:
        rows = list(_pieces(docs, buckets, common))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (1, 2))],
            names=["bucket", "heads", "pieces"])

    held, size = [], 0
    for batch in batches:
        for doc, text_hash, text in zip(*batch.columns):
            held.append((doc.as_py(), text_hash.as_py(), text.as_py()))
            size += len(held[-1][2])
            if size >= BATCH_BYTES:
                yield packed(held)
                held, size = [], 0
    if held:
        yield packed(held)


def _spans(runs: np.ndarray) -> pa.RecordBatch:
    start = runs["start"].astype(np.int64)
    return pa.RecordBatch.from_pydict({"doc": runs["doc"], "text_hash": runs["text"],
                                       "start": start, "end": start + runs["size"]})


def _settle_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of bytes under suffixes that occurred earlier, from one bucket.

    Only the first of equal suffixes is held on to, so many copies take no
    more memory than a few.
    """
    unpack = zstandard.ZstdDecompressor().decompress
    runs, hashes = np.empty(0, PIECE), np.empty(0, np.uint64)
    heads, texts, size = [], [], 0

    def settle() -> pa.RecordBatch:
        nonlocal runs, hashes, size
        new = np.concatenate(heads)
        found = _suffix_hashes(new, np.frombuffer(b"".join(texts), np.uint8))
        heads.clear()
        texts.clear()
        size = 0
        runs, hashes = _in_order(np.concatenate([runs, new]), np.concatenate([hashes, found]))
        again = _again(hashes)
        marked = _part(runs, again)
        runs, hashes = _part(runs, ~again), hashes[~again]
        return _spans(marked)

    for batch in batches:
        for head, pieces in zip(batch.column("heads"), batch.column("pieces")):
            found = _from_bytes(unpack(head.as_py()))
            if not pieces.is_valid:
                yield _spans(found)
                continue
            heads.append(found)
            texts.append(unpack(pieces.as_py()))
            size += len(texts[-1])
            if size >= max(2 * BUCKET_BYTES, len(hashes)):
                yield settle()
    if heads:
        yield settle()


def _common_strings(rows: DataFrame) -> np.ndarray:
    """Sorted hashes of the strings of :data:`ANCHOR` bytes that occur more
    than about :data:`OFTEN` times, at most :data:`KNOWN_COMMON`; they only
    steer what goes to which bucket."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8)
            if len(data):
                rng = np.random.default_rng(len(data))
                at = rng.integers(0, len(data) - ANCHOR + 1, -(-len(data) // SAMPLED))
                strings = data[at[:, None] + np.arange(ANCHOR)].ravel()
                places = np.arange(len(at)) * ANCHOR
                hashes = range_hashes(prefix_sums(strings), places, places + ANCHOR)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["string"])

    counts = rows.select("bytes").mapInArrow(sample, "string long").groupBy("string").count()
    found = (counts.where(F.col("count") > OFTEN // SAMPLED)
             .orderBy(F.desc("count"), "string").limit(KNOWN_COMMON).select("string").collect())
    return np.sort(np.array([r.string for r in found], np.int64).view(np.uint64))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Where strings of :data:`LENGTH` bytes start that also start earlier.

    ``documents`` comes from :func:`keyed`.  Returns ``doc, text_hash, spans``
    for documents that have any: spans are
    structs ``start, end`` in bytes, end exclusive, which may overlap.
    Earlier is in a document with a smaller id or earlier in the same one.
    Documents with the same id and different texts are ordered by a hash of
    the text; repeated rows are one document.  A null id is the smallest.
    """
    rows = documents.where(F.length("bytes") >= LENGTH)
    total = rows.agg(F.sum(F.length("bytes"))).first()[0] or 0
    buckets = int(total * COPIES // BUCKET_BYTES) + 1
    common = documents.sparkSession.sparkContext.broadcast(_common_strings(rows))
    pieces = rows.mapInArrow(lambda batches: _deal(batches, buckets, common.value),
                             "bucket long, heads binary, pieces binary")
    spans = pieces.groupBy("bucket").applyInArrow(_settle_bucket, "doc long, text_hash long, start long, end long")
    return spans.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def keyed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc, text_hash, bytes``: the id (null: the smallest number) and the UTF-8 text (null: empty).

    The hash tells texts of one id apart.  It is 0 where no id has two texts,
    so it takes no room in what is shuffled.
    """
    rows = documents.select(F.coalesce(doc_id, F.lit(-(1 << 63))).alias("doc"),
                            F.xxhash64(text).alias("text_hash"),
                            F.coalesce(F.encode(text, "UTF-8"), F.lit(b"")).alias("bytes"))
    ids = rows.groupBy("doc").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b"))
    return rows.withColumn("text_hash", F.lit(0).cast("long")) if ids.where("a != b").isEmpty() else rows


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("bytes"), batch.column("spans")):
            text, merged = text.as_py(), []
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            at, rest = 0, []
            for start, end in merged:
                rest.append(text[at:start])
                at = end
            kept.append(b"".join([*rest, text[at:]]))
            removed.append([{"start": a, "end": b} for a, b in merged])
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(kept, pa.binary()), pa.array(removed, spans)],
                                         names=["doc", "kept", "removed"])


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes under earlier strings.

    Returns ``doc_id, kept`` (the remaining bytes; a cut may fall inside a
    character) and ``removed`` (merged spans, see :func:`repeated_spans`).
    Null texts are empty; texts shorter than :data:`LENGTH` stay whole.
    """
    rows = keyed(documents, doc_id, text)
    cut = (rows.join(repeated_spans(rows), ["doc", "text_hash"], "left").select("doc", "bytes", "spans")
           .mapInArrow(_cut, "doc long, kept binary, removed array<struct<start:long,end:long>>"))
    return cut.select(F.when(F.col("doc") != -(1 << 63), F.col("doc")).alias("doc_id"), "kept", "removed")
