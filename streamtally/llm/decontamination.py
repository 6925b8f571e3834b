"""Find benchmark passages in documents with a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words.  A document holds a
window only if it holds every word of it, so the rarest word of a window (by
document frequency in the corpus) is a sufficient join key: the prefix of the
window's words in rarity order.  A match on that word fixes where the window
would start; windows that would begin before or end after the text are
dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from streamtally.llm.common import annotate, lower_words, stored

WINDOW = 10
# Bytes of benchmark text whose windows are broadcast at once; a larger
# benchmark is matched block by block.
BLOCK_BYTES = 8 << 20

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("hits", ArrayType(StructType([StructField("start", LongType()),
                                              StructField("end", LongType())]))),
    StructField("items", ArrayType(StringType())),
])


def _windows(text: str, size: int) -> set[tuple[bytes, ...]]:
    words = lower_words(text.encode())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _blocks(benchmark: DataFrame, item: str, text: str, limit: int) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of about ``limit`` bytes, one at a time on the driver."""
    block, held = [], 0
    for name, words in benchmark.where(F.col(text).isNotNull()).select(
            F.col(item).cast("string"), text).toLocalIterator():
        block.append((name, words))
        held += len(words)
        if held >= limit:
            yield block
            block, held = [], 0
    if block:
        yield block


def _document_frequency(documents: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each word of ``vocabulary`` occurs, over all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                counts.update(shared.value.intersection(lower_words(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                          pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = (documents.where(F.col(text).isNotNull()).select(text)
            .mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n")))
    return {bytes(word): n for word, n in rows.collect()}


def _index(block: list[tuple], size: int, frequency: dict[bytes, int]) -> dict:
    """Windows by rarest word and its offset: {word: [(offset, length, {window: items})]}."""
    owners = defaultdict(set)
    for name, text in block:
        for window in _windows(text, size):
            owners[window].add(name)
    index = defaultdict(dict)
    for window, names in owners.items():
        rarest = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
        index[window[rarest]].setdefault((rarest, len(window)), {})[window] = names
    return {word: [(offset, length, found) for (offset, length), found in sorted(by.items())]
            for word, by in index.items()}


def _search(texts: list[bytes | None], index: dict) -> list[dict]:
    out = []
    for text in texts:
        words = lower_words(text or b"")
        starts, items = {}, set()
        for at in [i for i, word in enumerate(words) if word in index]:
            for offset, length, windows in index[words[at]]:
                start = at - offset
                if start < 0 or start + length > len(words):
                    continue
                names = windows.get(tuple(words[start:start + length]))
                if names is not None:
                    starts[start] = max(length, starts.get(start, 0))
                    items |= names
        hits = []
        for start, length in sorted(starts.items()):
            if hits and start <= hits[-1]["end"]:
                hits[-1]["end"] = max(hits[-1]["end"], start + length)
            else:
                hits.append({"start": start, "end": start + length})
        out.append({"n_words": len(words), "hits": hits, "items": sorted(x for x in items if x is not None)})
    return out


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                            item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                            block_bytes: int = BLOCK_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Benchmark windows in every document.

    Returns one row per document: ``row``, a struct of its columns in ``keep``
    (or all), so no column name can clash; ``n_words``; ``hits``, the word
    ranges covered by windows, end exclusive; ``n_hit``, the words inside any
    of them; and ``items``, the sorted ids (as strings) of the items found.

    An item shorter than ``window`` words is one window of all its words.
    Null or empty texts have no words; an item without words matches nothing;
    an item without an id marks words but is not listed; repeated items and
    documents are each treated alike.  A benchmark of more than
    ``block_bytes`` is matched block by block, with the hits so far stored
    between blocks.
    """
    context = documents.sparkSession.sparkContext
    keep = documents.columns if keep is None else keep
    none = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                            F.col(f"`{text}`").alias("text"), F.lit(0).cast("long").alias("n_words"),
                            F.array().cast(FOUND["hits"].dataType).alias("hits"),
                            F.array().cast(FOUND["items"].dataType).alias("items"))
    rows, blocks = none, _blocks(benchmark, item, item_text, block_bytes)
    block = next(blocks, [])
    while True:
        following = next(blocks, None)
        vocabulary = {word for _, passage in block for word in lower_words(passage.encode())}
        frequency = _document_frequency(documents, text, vocabulary) if vocabulary else {}
        index = context.broadcast(_index(block, window, frequency))
        found = annotate(rows, "text", lambda texts, index=index: _search(texts, index.value), FOUND,
                         ["row", "hits", "items", *(["text"] if following else [])])
        rows = found.select("row.row", *(["row.text"] if following else []), "result.n_words",
                            F.concat("row.hits", "result.hits").alias("hits"),
                            F.array_union("row.items", "result.items").alias("items"))
        if following is None:
            break
        rows, block = stored(rows, "benchmark-hits"), following
    begin = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(
        F.array_sort("hits"), begin,
        lambda seen, hit: F.struct(
            (seen.n + F.greatest(F.lit(0), hit.end - F.greatest(hit.start, seen.end))).alias("n"),
            F.greatest(seen.end, hit.end).alias("end")),
        lambda seen: seen.n)
    return rows.select("row", "n_words", "hits", covered.alias("n_hit"), F.array_sort("items").alias("items"))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    return find_benchmark_passages(documents, benchmark, **options).where("n_hit = 0").select("row.*")
