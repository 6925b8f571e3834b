"""Score the quality of documents by regularised quadratic discriminants.

A few statistics are taken of every text and transformed so that good and bad
documents each spread about like a normal distribution.  Means and covariances
of both classes are learned from labelled documents.  A document's score is
the probability of the good class, from the difference of the two log
densities at its statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from streamtally.llm.common import annotate

FEATURES = ("variety", "symbols", "capitals", "punctuation", "digits", "word_length")

SPACES = b" \t\n\r\v\f"
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123)) + bytes(range(0xC0, 0x100))
DIGITS = b"0123456789"
PUNCTUATION = b".,;:'\"()-?"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in PUNCTUATION)

# Usual text that every text is taken to have besides its own: words for the
# variety, characters or words for the shares.
USUAL_WORDS = 20
USUAL_SIZE = 50
# Labelled documents that the common spread of the statistics counts for when
# a class's covariance is estimated.
SHRINKAGE_ROWS = 50
LEAST_VARIANCE = 1e-9
# Log odds are cut here, so that scores stay between 0 and 1 in floating point.
MOST_LOG_ODDS = 30.0


def statistics(text: bytes) -> list[float]:
    """The transformed statistics named in :data:`FEATURES`."""
    words = text.split()
    n = len(words)
    count = lambda kind: len(text) - len(text.translate(None, kind))
    chars = len(text.translate(None, SPACES + INSIDE_CHARACTER))
    share = lambda part, total, usual: math.log((part + usual * USUAL_SIZE) / (total + USUAL_SIZE))
    return [math.log(len(set(words)) + USUAL_WORDS) / math.log(n + USUAL_WORDS),
            share(count(SYMBOLS), chars, 0.002), share(count(CAPITALS), count(LETTERS), 0.03),
            share(count(PUNCTUATION), chars, 0.03), share(count(DIGITS), chars, 0.005), share(chars, n, 5)]


def measure(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the columns in ``keep``, or all) and ``features`` of every document.

    Null texts count as empty.
    """
    found = annotate(documents, text, lambda texts: [statistics(t or b"") for t in texts],
                     ArrayType(DoubleType()), keep)
    return found.select("row", F.col("result").alias("features"))


@dataclass
class NormalClass:
    """A normal distribution with the inverse of its covariance's Cholesky factor at hand."""

    mean: np.ndarray
    whiten: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, log_share: float) -> NormalClass:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), log_share - float(np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        """Log density times the class's share, up to a constant that all classes have."""
        return self.log_scale - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass
class Discriminant:
    """Normal distributions of good and bad documents; a class without any has none."""

    good: NormalClass | None
    bad: NormalClass | None

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each row to be good: 1 or 0 if only one class is known, 0.5 if none is."""
        if self.good is None or self.bad is None:
            return np.full(len(rows), 0.5 + 0.5 * (self.good is not None) - 0.5 * (self.bad is not None))
        odds = self.good.log_density(rows) - self.bad.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(odds, -MOST_LOG_ODDS, MOST_LOG_ODDS)))


def fit(measured: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> Discriminant:
    """Learn both classes from all labelled documents.

    ``measured`` comes from :func:`measure`, ``labels`` has the id and
    ``quality`` (1 good, 0 bad; null: not used).  Labels that contradict each
    other count as bad.  Spark sums the statistics and their products, so two
    rows reach the driver, however many documents have labels.
    """
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    known = labels.where("quality is not null").groupBy(F.col(doc_id).alias("id")).agg(F.min("quality").alias("quality"))
    x = [F.col("features")[i] for i in range(size)]
    sums = (measured.select(F.col(f"row.`{doc_id}`").alias("id"), "features").join(known, "id")
            .groupBy((F.col("quality") == 1).alias("good"))
            .agg(F.count("*").alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
                 F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"))
            .collect())
    total = sum(r.n for r in sums)
    spread = {}
    for r in sums:
        mean, products = np.array(r.sums) / r.n, np.zeros((size, size))
        for (i, j), value in zip(pairs, r.products):
            products[i, j] = products[j, i] = value / r.n
        spread[r.good] = r.n, mean, products - np.outer(mean, mean)
    common = np.diag(sum((n / total * np.diag(c) for n, _, c in spread.values()), np.zeros(size)) + LEAST_VARIANCE)
    classes = {good: NormalClass.of(mean, (n * c + SHRINKAGE_ROWS * common) / (n + SHRINKAGE_ROWS), math.log(n / total))
               for good, (n, mean, c) in spread.items()}
    return Discriminant(classes.get(True), classes.get(False))


def score_quality(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``row`` and ``score`` (0 to 1, higher: better) of every measured document."""
    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(features.to_numpy())) if len(features) else [], dtype=float)

    return measured.select("row", score("features").alias("score"))
