"""Tell the language of a text by its nearest centroid.

A text becomes a vector of its letter trigrams, hashed into a fixed number of
bins, with logarithmic frequency times inverse document frequency and unit
length.  Each language is described by a few centroids, the cluster means of
such vectors; the language of the nearest one by cosine wins.  A text that is
farther from it than nearly all texts the centroid was made of is marked as
far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField, StructType

from streamtally.llm.common import annotate

BINS = 8192
CENTROIDS = 3
# About how many texts of each language the centroids are clustered from.
TEXTS_PER_LANGUAGE = 300
# Share of a centroid's own texts that lie beyond its limit.
FAR_SHARE = 0.01
UNKNOWN = "und"

GUESS = StructType([StructField("lang", StringType()), StructField("score", DoubleType()),
                    StructField("far", BooleanType())])


def trigrams(text: str) -> np.ndarray:
    """How often each hashed trigram of letters occurs; other characters count as one kind of gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 0x61) | ((codes > 0x7A) & (codes < 0xAA)), np.uint32(0x20), codes)
    padded = np.concatenate([[np.uint32(0x20)], codes, [np.uint32(0x20)]]).astype(np.uint32)
    mixed = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA77)) ^ (
        padded[2:] * np.uint32(0xC2B2AE3D))
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BINS.bit_length() + 1), minlength=BINS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


class Centroids:
    """Cluster means of labelled vectors, by language."""

    def __init__(self, idf: np.ndarray, vectors: np.ndarray, langs: list[str], seed: int = 3):
        self.idf = idf
        rng = np.random.default_rng(seed)
        means, self.langs, limits = [], [], []
        vectors = _unit(vectors * idf)
        for lang in sorted(set(langs)):
            own = vectors[[i for i, x in enumerate(langs) if x == lang]]
            centres = own[rng.choice(len(own), min(CENTROIDS, len(own)), replace=False)]
            for _ in range(10):
                nearest = (own @ centres.T).argmax(axis=1)
                centres = _unit(np.array([own[nearest == i].mean(axis=0) if (nearest == i).any() else c
                                          for i, c in enumerate(centres)]))
            near = own @ centres.T
            nearest = near.argmax(axis=1)
            for i, centre in enumerate(centres):
                if (nearest == i).any():
                    means.append(centre)
                    self.langs.append(lang)
                    limits.append(np.quantile(near[nearest == i, i], FAR_SHARE))
        self.means, self.limits = np.array(means, np.float32), np.array(limits)

    def guess(self, texts: list[bytes | None]) -> list[dict]:
        out = []
        for at in range(0, len(texts), 256):
            part = [(t or b"").decode(errors="replace") for t in texts[at:at + 256]]
            near = _unit((np.log1p(np.array([trigrams(t) for t in part])) * self.idf).astype(np.float32)) @ self.means.T
            for text, row, best in zip(part, near, near.argmax(axis=1)):
                if any(map(str.isalpha, text)):
                    out.append({"lang": self.langs[best], "score": float(np.clip(row[best], 0, 1)),
                                "far": bool(row[best] < self.limits[best])})
                else:
                    out.append({"lang": UNKNOWN, "score": 0.0, "far": True})
        return out


def _document_frequency(rows: DataFrame) -> tuple[int, np.ndarray]:
    """Texts, and texts with each bin, over all rows; a task sends one row for each bin."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BINS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found += trigrams(text.as_py().decode(errors="replace")) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS + 1)), pa.array(np.append(found, n))], ["bin", "n"])

    sums = np.zeros(BINS + 1, np.int64)
    for at, n in rows.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n")).collect():
        sums[at] = n
    return int(sums[BINS]), sums[:BINS]


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Centroids | None:
    """Learn centroids from ``labelled`` rows; null texts or languages are left out.

    Document frequencies cover all rows.  The clusters are made from about
    :data:`TEXTS_PER_LANGUAGE` distinct texts of each language, drawn by a hash
    of the text.  Returns None if no row has a letter.
    """
    rows = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()).select(text, lang)
    # Copies count once, or a language of many copies of a few texts might get none drawn.
    counts = {name: n for name, n in rows.groupBy(lang).agg(F.count_distinct(F.xxhash64(text))).collect()}
    if not counts:
        return None
    n, found = _document_frequency(rows.select(F.col(text).cast("binary")))
    step = 1 << 20
    share = F.create_map(*[F.lit(x) for name, count in counts.items()
                           for x in (name, min(step, TEXTS_PER_LANGUAGE * step // count + 1))])
    drawn = rows.where(F.pmod(F.xxhash64(text), F.lit(step)) < share[F.col(lang)]).distinct()

    def vectors(texts: list[bytes | None]) -> list[bytes]:
        return [np.log1p(trigrams(t.decode(errors="replace"))).astype(np.float16).tobytes() for t in texts]

    sample = sorted((r.row[lang], bytes(r.result)) for r in
                    annotate(drawn, text, vectors, BinaryType(), [lang]).collect())
    if not sample:
        return None
    idf = np.log((1 + n) / (1 + found)).astype(np.float32) + np.float32(0.1)
    data = np.stack([np.frombuffer(v, np.float16) for _, v in sample]).astype(np.float32)
    return Centroids(idf, data, [name for name, _ in sample])


def guess_language(documents: DataFrame, model: Centroids | None, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """The language of every text: ``row`` (a struct of the columns in
    ``keep``, or all), ``lang``, ``score`` (the cosine, 0 to 1) and ``far``.

    Null texts and texts without a letter are :data:`UNKNOWN`, and so is
    everything without a model.  Invalid UTF-8 becomes U+FFFD.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def guess(texts: list[bytes | None]) -> list[dict]:
        if shared.value is None:
            return [{"lang": UNKNOWN, "score": 0.0, "far": True} for _ in texts]
        return shared.value.guess(texts)

    return annotate(documents, text, guess, GUESS, keep).select("row", "result.*")
