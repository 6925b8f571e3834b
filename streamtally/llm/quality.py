"""Keep documents whose rule statistics look like those of good documents.

Texts with few words or many repeated passages are rejected by fixed rules.
For the others a few statistics are taken (word lengths, symbols, letter case,
how often words come back and the like).  An isolation forest, grown on documents
labelled good, isolates unusual combinations of them in few random splits: a
short average path means an anomaly.  The path length below which a document
is rejected is calibrated on all labelled documents.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from streamtally.llm.common import annotate, stored

# Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

TREES = 100
TREE_ROWS = 256
DEPTH = 8
# Most labelled documents that the forest is grown on.
FOREST_ROWS = 20_000
SCORE_STEPS = 1000
# Share of good documents that the calibrated threshold may reject.
GOOD_LOSS = 0.005

SPACES = b" \t\n\r\v\f"
INSIDE_CHARACTER = bytes(range(0x80, 0xC0))
PUNCTUATION = b"!\"'(),-./:;?[]_`{}~"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(0xC0, 0x100))
# Words of usual text that every text is taken to have besides its own.
DAMPING = 100

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURED = StructType([*(StructField(c, LongType()) for c in COUNTS),
                       StructField("features", ArrayType(DoubleType()))])
JUDGED = StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("score", DoubleType())])


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``window`` (a power of two) words that occur
    twice or more.

    Word numbers are joined pairwise into numbers of ever longer windows,
    which stay exact because each round numbers its distinct windows anew.
    """
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    kinds, step = len(numbers), 1
    while step < window:
        ids = ids[:-step] * kinds + ids[step:]
        step *= 2
        distinct, ids = np.unique(ids, return_inverse=True)
        kinds = len(distinct)
        if kinds == len(ids):
            return 0
    again = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[list[int], list[float]]:
    """The counts named in :data:`COUNTS` and the features of the forest."""
    words = text.split()
    n = len(words)
    size = lambda *without: len(text.translate(None, b"".join(without)))
    whole = len(text)
    chars = size(SPACES, INSIDE_CHARACTER)
    symbols, marks = whole - size(SYMBOLS), whole - size(PUNCTUATION)
    upper, letters = whole - size(UPPER), whole - size(LETTERS)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    counts = [n, chars, symbols, repeated_lines, repeats]
    # Shares are damped, so that a few odd words do not mark a short text.
    share = lambda part, total, usual=0.0: (part + usual * DAMPING) / (total + DAMPING)
    # Of how few words a text is made.  Distinct words grow with a power of the
    # length, so their share would mark long texts; the power does not.
    variety = math.log(len(set(words))) / math.log(n) if n > 1 else 1.0
    return counts, [variety, share(chars, n, 5), share(symbols, n), share(5 * marks, chars, 0.5),
                    share(upper, letters / 5), share(chars - letters - marks, chars)]


class IsolationForest:
    """Random splits over rows of features, as arrays of complete binary trees.

    Splits are drawn over the range ``low`` to ``high`` of each feature, which
    may be wider than that of ``rows``: what lies where no row does is then
    isolated at once.
    """

    def __init__(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        self.feature = np.zeros((TREES, nodes), np.int64)
        self.split = np.full((TREES, nodes), np.inf)
        self.path = np.zeros((TREES, nodes))
        self.usual = max(1.0, self._rest(min(len(rows), TREE_ROWS)))
        for tree in range(TREES):
            sample = rows[rng.choice(len(rows), min(len(rows), TREE_ROWS), replace=False)]
            self._grow(tree, 0, 0, sample, low.copy(), high.copy(), rng)

    @staticmethod
    def _rest(n: int) -> float:
        """Average path of an unsuccessful search among ``n`` rows."""
        return 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray,
              rng: np.random.Generator) -> None:
        wide = np.flatnonzero(high > low)
        if depth == DEPTH or len(rows) < 2 or not len(wide):
            self._fill(tree, node, depth, depth + self._rest(len(rows)))
            return
        feature = rng.choice(wide)
        split = rng.uniform(low[feature], high[feature])
        self.feature[tree, node], self.split[tree, node] = feature, split
        left = rows[:, feature] <= split
        below, above = high.copy(), low.copy()
        below[feature] = above[feature] = split
        self._grow(tree, 2 * node + 1, depth + 1, rows[left], low, below, rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[~left], above, high, rng)

    def _fill(self, tree: int, node: int, depth: int, path: float) -> None:
        """A leaf above the last level: its left descendants repeat its path."""
        self.path[tree, node] = path
        if depth < DEPTH:
            self._fill(tree, 2 * node + 1, depth + 1, path)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 to 1; usual rows lie below 0.5."""
        trees = np.arange(TREES)
        total = np.empty(len(rows))
        for at in range(0, len(rows), 4096):
            part = rows[at:at + 4096]
            node = np.zeros((len(part), TREES), np.int64)
            for _ in range(DEPTH):
                value = np.take_along_axis(part, self.feature[trees, node], axis=1)
                node = 2 * node + 1 + (value > self.split[trees, node])
            total[at:at + 4096] = self.path[trees, node].mean(axis=1)
        return 2.0 ** (-total / self.usual)


def _measured(texts: list[bytes | None]) -> list[dict]:
    return [dict(zip(COUNTS, counts), features=features)
            for counts, features in (measure(text or b"") for text in texts)]


def _judged(texts: list[bytes | None], forest: IsolationForest | None) -> list[dict]:
    rows = [measure(text or b"") for text in texts]
    scores = forest.score(np.array([f for _, f in rows])) if forest and rows else [0.0] * len(rows)
    return [dict(zip(COUNTS, counts), score=float(score)) for (counts, _), score in zip(rows, scores)]


def fit(documents: DataFrame, labels: DataFrame, text: str = "text",
        doc_id: str = "doc_id") -> tuple[IsolationForest | None, float]:
    """Grow the forest and calibrate its threshold; ``labels`` has the id and
    ``quality`` (1 good, 0 bad; null: not used).

    The forest sees the good ones of about :data:`FOREST_ROWS` labelled
    documents at most, drawn by a hash of their id.  The threshold uses all labelled documents: it is the
    score that best separates bad from good ones while rejecting at most
    :data:`GOOD_LOSS` of the good.  Without good documents there is no
    forest, without bad ones no threshold, and only the base rules reject.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy(doc_id).agg(F.min("quality").alias("quality"))
    # Joined by their statistics: texts are larger and stay where they are read.
    measured = annotate(documents.select(doc_id, text), text, _measured, MEASURED, [doc_id])
    rows = stored(measured.select(F.col(f"row.`{doc_id}`").alias("id"), "result.*")
                  .join(known.withColumnRenamed(doc_id, "id"), "id"), "quality-statistics")
    rules = (F.col("n_words") >= LEAST_WORDS) & (
        100 * F.col("n_repeat_words") <= MOST_REPEATED_PERCENT * F.col("n_words"))
    n = rows.where(rules).count()
    step = 1 << 20
    share = min(step, FOREST_ROWS * step // max(1, n))
    drawn = (rows.where(rules & (F.pmod(F.xxhash64("id"), F.lit(step)) < share))
             .select("id", "quality", "features").collect())
    good = [r.features for r in sorted(drawn, key=lambda r: (r.id, r.features)) if r.quality == 1]
    if not good:
        return None, 2.0
    low, high = np.quantile(np.array([r.features for r in drawn]), [0.001, 0.999], axis=0)
    forest = IsolationForest(np.array(good), low, high)
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("int")
    def step_of(features: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(features.to_numpy())) * SCORE_STEPS).astype("int32")

    counts = np.zeros((2, SCORE_STEPS + 1))
    scored = rows.where(rules).select("quality", step_of("features").alias("step"))
    for quality, at, count in scored.groupBy("quality", "step").count().collect():
        counts[int(quality == 1), at] += count
    bad, fine = counts
    if not bad.sum():
        return forest, 2.0
    above = lambda c: np.cumsum(c[::-1])[::-1] / max(1, c.sum())
    gain = np.where(above(fine) <= GOOD_LOSS, above(bad) - above(fine), -1)
    best = np.flatnonzero(gain == gain.max())
    return forest, float(best[len(best) // 2]) / SCORE_STEPS


def judge_quality(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  keep: list[str] | None = None) -> DataFrame:
    """Statistics and verdict for every document.

    Returns ``row`` (a struct of the document's columns in ``keep``, or all),
    the counts named in :data:`COUNTS`, ``score``, ``base_failed`` and
    ``kept``.  Null and empty texts have no words and fail the base rules.
    Repeated rows get equal verdicts; labels that contradict each other count
    as bad.
    """
    forest, threshold = fit(documents, labels, text, doc_id)
    shared = documents.sparkSession.sparkContext.broadcast(forest)
    found = annotate(documents, text, lambda texts: _judged(texts, shared.value), JUDGED, keep).select("row", "result.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumns({"base_failed": failed, "kept": ~failed & (F.col("score") < threshold)})


def good_documents(documents: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge_quality(documents, labels, **options).where("kept").select("row.*")
