"""Keyed upserts into the stored word-count table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_KEYS = ["time_window", "word"]


def last_updates(updates: DataFrame, keys: list[str] | None = None,
                 order: list[str] | None = None, value: str = "count") -> DataFrame:
    """The value of the last update per key, by the ``order`` columns.

    One grouped ``max_by``; partial aggregation keeps a hot key to one row per
    task before the shuffle.
    """
    keys = keys or COUNT_KEYS
    order = order or ["batch_id", "seq"]
    ordering = F.struct(*[F.col(c) for c in order])
    return updates.groupBy(*keys).agg(F.max_by(value, ordering).alias(value))


def upsert(stored: DataFrame, changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Replace stored rows that have a change with the same key, add the rest.

    Rows whose key has a null never match (SQL equality), so stored rows with
    a null word pass through untouched.  ``changes`` must hold one row per key.
    """
    keys = keys or COUNT_KEYS
    cols = stored.columns
    kept = stored.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*[c for c in cols if c in changes.columns]),
                            allowMissingColumns=True).select(*cols)


def with_ids(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Give changed rows the ``id`` of their stored row; new ones are numbered
    after the largest stored id, with gaps."""
    ids = stored.groupBy(*COUNT_KEYS).agg(F.min("id").alias("id"))
    last = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return changes.join(ids, COUNT_KEYS, "left").withColumn(
        "id", F.coalesce("id", F.lit(last + 1) + F.monotonically_increasing_id()))


def upsert_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``time_window, word, count`` rows into a result table, which may have an ``id``."""
    if "id" not in stored.columns:
        return upsert(stored.select(*COUNT_KEYS, "count"), changes)
    return upsert(stored.select("id", *COUNT_KEYS, "count"), with_ids(changes, stored))
