"""Gap-based sessions, computed in two levels so a busy key does not put its
whole history in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.time import HOUR_US, epoch_micros
from streamtally.operators.prefix import blocked_running


def gap_sessions(events: DataFrame, keys: list[str], ts: str, gap_us: int,
                 bucket_us: int = HOUR_US) -> DataFrame:
    """Group events into sessions: a new session starts when the gap to the
    previous event of the key exceeds ``gap_us``; equal times share a session.

    Level one builds sessions inside (key, time bucket) with Spark's
    ``session_window``.  Only the first and the last session of a bucket can
    continue in a neighbouring one, so level two orders one row per key and
    bucket and chains those.  A key thus has as many rows in a task as there
    are buckets in the log, however many events it has.  Returns keys,
    ``session_start``, ``session_end`` and ``events``.
    """
    # session_window joins an event to a session when it lies strictly
    # inside start..last+gap; one extra microsecond makes a gap of exactly
    # gap_us join as well.
    gap = f"{gap_us + 1} microseconds"
    local = (events.withColumn("_bucket", F.floor(epoch_micros(ts) / F.lit(bucket_us)))
             .groupBy(*keys, "_bucket", F.session_window(ts, gap))
             .agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"),
                  F.count(F.lit(1)).alias("_n")))
    buckets = local.groupBy(*keys, "_bucket").agg(
        F.array_sort(F.collect_list(F.struct("_start", "_end", "_n"))).alias("_sessions"))

    in_order = Window.partitionBy(*keys).orderBy("_bucket")
    before = F.lag(F.element_at("_sessions", -1)["_end"]).over(in_order)
    since = epoch_micros(F.col("_sessions")[0]["_start"]) - epoch_micros(before)
    joins = F.coalesce(since <= F.lit(gap_us), F.lit(False))
    # A bucket's last session opens a new chain unless it is also the first
    # one and joins the bucket before.
    opens = (~(F.col("_joins") & (F.size("_sessions") == 1))).cast("long")
    chained = (buckets.withColumn("_joins", joins)
               .withColumn("_chain", F.sum(opens).over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    pieces = chained.select(*keys, "_joins", "_chain", F.size("_sessions").alias("_size"),
                            F.posexplode("_sessions").alias("_at", "_s"))
    chain = (F.when(F.col("_at") == F.col("_size") - 1, F.col("_chain"))
             .when((F.col("_at") == 0) & F.col("_joins"), F.col("_chain") - 1))
    # Sessions between the first and the last one of a bucket stand alone.
    return (pieces.withColumn("_id", chain)
            .groupBy(*keys, "_id", F.when(F.col("_id").isNull(), F.col("_s._start")).alias("_alone"))
            .agg(F.min("_s._start").alias("session_start"), F.max("_s._end").alias("session_end"),
                 F.sum("_s._n").alias("events"))
            .drop("_id", "_alone"))


def session_numbers(events: DataFrame, key: str, ts: str, gap_us: int) -> DataFrame:
    """Number the gap session that each time of a key belongs to.

    Returns one row per ``key`` and ``ts`` with a unique ``session`` number;
    join it to the events to name theirs.  Only distinct times are put in
    order, hour by hour, so a burst of events at one time costs one row.
    Rows without a key are left out.  The numbers are checkpointed: a lost
    executor does not deal them anew.
    """
    hour = F.floor(epoch_micros(ts) / F.lit(HOUR_US))
    times = events.where(F.col(key).isNotNull()).select(key, ts).distinct()
    after = blocked_running(times, [key], hour, [ts], ts, "_before", how="max", inclusive=False)
    opens = F.coalesce(epoch_micros(ts) - epoch_micros("_before") > F.lit(gap_us), F.lit(True))
    numbered = after.select(key, ts, F.monotonically_increasing_id().alias("_number"), opens.alias("_opens")).checkpoint()
    # The latest opening at or before a time is the start of its session.
    openings = numbered.withColumn("_opening", F.when(F.col("_opens"), F.struct(ts, "_number")))
    return (blocked_running(openings, [key], hour, [ts], "_opening", "_latest", how="max")
            .select(key, ts, F.col("_latest._number").alias("session")))
