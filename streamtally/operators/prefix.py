"""Running aggregates over long ordered sequences, split into blocks.

A running aggregate over one topic partition (or one user) would put the
whole sequence in a single task.  Here the sequence is cut into blocks of a
bounded size: each block aggregates on its own in parallel, a small per-block
summary is scanned in order, and the two are combined.  The only full-size
shuffle is the one that clusters rows by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.time import epoch_micros

_AGGS = {"max": F.max, "sum": F.sum, "min": F.min}


def blocked_running(df: DataFrame, keys: list[str], block: Column, order: list[str],
                    value: str, out: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Running ``how`` (sum, max or min) of ``value`` per ``keys`` in ``order``.

    ``block`` must be non-decreasing along ``order`` within a key (for
    example ``offset div 65536`` or the hour of a timestamp).  With
    ``inclusive=False`` the current row is left out, so the first row of a
    key gets null.
    """
    agg = _AGGS[how]
    blk = df.withColumn("_blk", block)
    summary = blk.groupBy(*keys, "_blk").agg(agg(value).alias("_blk_total"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, "_blk", agg("_blk_total").over(earlier).alias("_carry"))
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end)
    local = blk.withColumn("_local", agg(value).over(within))
    joined = local.join(carried, [*keys, "_blk"], "left")
    if how == "sum":
        combined = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)) \
            .otherwise(F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
    elif how == "max":
        combined = F.greatest("_local", "_carry")
    else:
        combined = F.least("_local", "_carry")
    return joined.withColumn(out, combined).drop("_blk", "_local", "_carry")


def with_stream_time(records: DataFrame, keys: list[str] | None = None,
                     offsets_per_block: int = 1 << 16, out: str = "stream_time") -> DataFrame:
    """Add each record's stream time: the largest timestamp among records with
    a lower offset in the same topic partition (null for the first record).

    ``records`` must hold one row per (topic, partition, offset).
    """
    keys = keys or ["topic", "partition"]
    block = F.floor(F.col("offset") / F.lit(offsets_per_block))
    with_us = records.withColumn("_ts_us", epoch_micros("timestamp"))
    out_df = blocked_running(with_us, keys, block, ["offset"], "_ts_us", "_st_us", how="max",
                             inclusive=False)
    return out_df.withColumn(out, F.timestamp_micros("_st_us")).drop("_ts_us", "_st_us")
