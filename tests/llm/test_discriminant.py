"""Quality scores: density against numpy, held-out accuracy, and odd labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from streamtally.llm import discriminant


def scores(documents, labels) -> list:
    measured = discriminant.measure(documents)
    return discriminant.score_quality(measured, discriminant.fit(measured, labels)).collect()


def test_held_out_labels_are_predicted(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    held_out = F.col("doc_id") % 3 == 0
    found = {r.row.doc_id: r.score for r in scores(documents, labels.where(~held_out))}
    assert len(found) == documents.count()
    truth = labels.where(held_out).collect()
    good = [found[r.doc_id] >= 0.7 for r in truth if r.quality == 1]
    bad = [found[r.doc_id] < 0.7 for r in truth if r.quality == 0]
    assert np.mean(good) >= 0.97 and np.mean(bad) >= 0.9 and len(bad) > 10


def test_density_is_that_of_a_normal_distribution():
    rng = np.random.default_rng(1)
    root, mean, rows = rng.normal(size=(3, 3)), rng.normal(size=3), rng.normal(size=(20, 3))
    covariance = root @ root.T
    got = discriminant.NormalClass.of(mean, covariance, 0.0).log_density(rows)
    away = rows - mean
    want = -0.5 * (np.sum(away @ np.linalg.inv(covariance) * away, axis=1) + np.linalg.slogdet(covariance)[1])
    assert np.allclose(got, want)


def test_odd_rows_and_labels(spark):
    rows = [(1, "a few words of text"), (1, "a few words of text"), (2, None), (3, ""), (None, "### $$$"), (4, "x" * 200_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"features": F.lit(1), "row": F.lit(2)})
    labels = lambda *pairs: spark.createDataFrame(pairs, "doc_id long, quality int")
    # Without labels of one class the other one is certain; without any, nothing is.
    assert {r.score for r in scores(documents, labels((None, None)))} == {0.5}
    assert {r.score for r in scores(documents, labels((1, 1), (2, None)))} == {1.0}
    assert {r.score for r in scores(documents, labels((1, 1), (1, 0)))} == {0.0}
    both = scores(documents, labels((1, 1), (2, 0), (3, 0), (None, 1)))
    assert len(both) == len(rows) and all(0 <= r.score <= 1 for r in both)
    assert scores(documents.limit(0), labels((1, 1))) == []
