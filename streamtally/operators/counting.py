"""Windowed counts, per-update expansion and threshold routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.time import SECOND_US, bucket_start_ms

WINDOW_US = 10 * SECOND_US
# Counts expanded per task when a group's updates are spread over tasks.
EXPAND_CHUNK = 50_000


def with_time_window(df: DataFrame, ts_col: str = "timestamp", size_us: int = WINDOW_US,
                     out: str = "time_window") -> DataFrame:
    """Add the epoch-millisecond start of the tumbling window holding ``ts_col``."""
    return df.withColumn(out, bucket_start_ms(ts_col, size_us))


def window_count(df: DataFrame, keys: list[str], ts_col: str = "timestamp",
                 size_us: int = WINDOW_US, out: str = "count") -> DataFrame:
    """Count rows per key and epoch-aligned tumbling window; empty windows give no row.

    A plain grouped count: Spark aggregates partially before the shuffle,
    so a hot key costs one row per task, not one per record.
    """
    return (with_time_window(df, ts_col, size_us)
            .groupBy("time_window", *keys)
            .agg(F.count(F.lit(1)).alias(out)))


def expand_updates(totals: DataFrame, keys: list[str], total: str = "n",
                   before: str | None = None, out: str = "count",
                   chunk: int = EXPAND_CHUNK, partitions: int | None = None) -> DataFrame:
    """Turn per-group totals into the update stream a per-record counter emits.

    A group with ``n`` records (and ``p`` counted before, from ``before``)
    yields one row per update, with counts ``p + 1, ..., p + n``.  Only the
    totals cross the shuffle; the rows are generated afterwards.  A group
    larger than ``chunk`` is cut into ranges that are spread over tasks by an
    explicit repartition, so a hot key's updates are not built by one task.
    """
    spark = totals.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lo = (F.col(before) if before else F.lit(0)) + F.lit(1)
    hi = (F.col(before) if before else F.lit(0)) + F.col(total)
    ranges = (totals.where(F.col(total) > 0)
              .select(*keys, lo.cast("long").alias("_lo"), hi.cast("long").alias("_hi"))
              .withColumn("_chunk", F.explode(F.sequence(
                  F.lit(0).cast("long"),
                  F.floor((F.col("_hi") - F.col("_lo")) / F.lit(chunk)).cast("long"))))
              .withColumn("_start", F.col("_lo") + F.col("_chunk") * F.lit(chunk))
              .withColumn("_end", F.least(F.col("_hi"), F.col("_start") + F.lit(chunk - 1))))
    ranges = ranges.repartition(partitions, *keys, "_chunk")
    return ranges.select(*keys, F.explode(F.sequence("_start", "_end")).alias(out))


def route(count: Column | str, alert_above: int = 1, email_above: int = 0) -> Column:
    """First matching route of a count update: ``alert`` above the first
    threshold, else ``email`` above the second, else null (dropped)."""
    c = F.col(count) if isinstance(count, str) else count
    return (F.when(c > F.lit(alert_above), F.lit("alert"))
            .when(c > F.lit(email_above), F.lit("email")))


def running_totals(df: DataFrame, keys: list[str], step: str, amount: str = "m",
                   out: str = "count") -> DataFrame:
    """Running sum of ``amount`` per key group, ordered by ``step``.

    Used for commit-coalesced updates: the number of steps per window is
    bounded by window size over commit interval, so groups stay small.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(amount).over(w))
