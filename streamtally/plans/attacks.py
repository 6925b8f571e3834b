"""Attacks on accounts: incidents of linked failed logins, and what a lockout
rule would have done about them."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.logs import FAILED, SUCCEEDED
from streamtally.functions.time import MINUTE_US, SECOND_US, epoch_micros
from streamtally.operators.components import linked_groups
from streamtally.operators.counting import route
from streamtally.operators.sessions import session_numbers
from streamtally.plans.common import failed_logins, parsed_logs, work_dir

POSITION = ["partition", "offset"]


# ---------------------------------------------------------------- incidents

def name_incidents(failures: DataFrame, gap_us: int) -> DataFrame:
    """Add the incident of each failure, named after its first failure by event
    time, partition and offset (``incident_partition``, ``incident_offset``).

    Failures are linked when they share a user or an address and lie at most
    ``gap_us`` apart, directly or through others.  Those of one user, or of
    one address, without a longer gap are linked already, so groups are
    searched among such sessions and not among single failures.  An empty or
    null user or address links nothing.
    """
    named = failures
    for key, session in (("user_id", "_by_user"), ("ip_address", "_by_address")):
        known = failures.where(F.col(key) != F.lit(""))
        # Even numbers for sessions of users, odd ones for those of addresses.
        number = F.col("session") * F.lit(2) + F.lit(int(key == "ip_address"))
        named = named.join(session_numbers(known, key, "event_time", gap_us)
                           .select(key, "event_time", number.alias(session)), [key, "event_time"], "left")
    # A failure without user and address stands alone, under a negative number.
    alone = F.lit(-1) - F.monotonically_increasing_id()
    named = named.withColumn("_node", F.coalesce("_by_user", "_by_address", alone)).checkpoint()
    groups = linked_groups(named.withColumn("_via", F.coalesce("_by_address", "_node")), "_node", "_via")
    grouped = named.join(groups, "_node").select(*failures.columns, "label")
    first = grouped.groupBy("label").agg(F.min(F.struct("event_time", *POSITION)).alias("_first"))
    return grouped.join(first, "label").select(
        *failures.columns, *[F.col(f"_first.{c}").alias(f"incident_{c}") for c in POSITION])


def login_incidents(spark: SparkSession, tables_dir: str, gap_us: int = 60 * SECOND_US,
                    members_path: str | None = None) -> DataFrame:
    """Failed logins merged into incidents, so that an attack raises one alert
    instead of one for each failure.

    The incident of every failure (:func:`name_incidents`) is written to the
    table ``members_path``; the result sums up that table.  Incidents of one
    failure take the e-mail route, larger ones the alert route.
    """
    members_path = members_path or work_dir(spark, "incident-members")
    failures = failed_logins(spark, tables_dir, ["user_id", "event_time", "ip_address"])
    # Read several times below; the log is parsed once.
    failures = failures.select(*POSITION, "event_time", "user_id", "ip_address").checkpoint()
    name_incidents(failures, gap_us).write.mode("errorifexists").parquet(members_path)
    return (spark.read.parquet(members_path)
            .groupBy(*[F.col(f"incident_{c}").alias(c) for c in POSITION])
            .agg(F.min("event_time").alias("incident_start"), F.max("event_time").alias("incident_end"),
                 F.count(F.lit(1)).alias("failures"),
                 F.countDistinct(F.nullif("user_id", F.lit(""))).alias("users"),
                 F.countDistinct(F.nullif("ip_address", F.lit(""))).alias("addresses"))
            .withColumn("route", route("failures")))


# ---------------------------------------------------------------- lockout rule

def _locking(batches: Iterator[pa.RecordBatch], failures: int, span_us: int) -> Iterator[pa.RecordBatch]:
    """The failures that lock an account, from failures in order by user and time.

    Only the last few times of one user are held.  A lock lasts as long as
    failures count, so none from before it counts after it.
    """
    user, recent, until = None, deque(maxlen=failures), None
    for batch in batches:
        locking = []
        for i, (name, us) in enumerate(zip(batch["user_id"].to_pylist(), batch["us"].to_pylist())):
            if name != user:
                user, until = name, None
                recent.clear()
            if until is not None and us < until:
                continue
            recent.append(us)
            if len(recent) == failures and us - recent[0] < span_us:
                locking.append(i)
                until = us + span_us
                recent.clear()
        yield batch.take(pa.array(locking, pa.int64()))


def account_locks(logins: DataFrame, failures: int, span_us: int) -> DataFrame:
    """The failures (``user_id, us, partition, offset``) that lock their account.

    ``logins`` has these columns and ``failed``.  A lock comes at the latest
    with the ``failures``-th failure of one moment, so later ones of that
    moment are left out before users are put in order: a user under attack
    brings a few rows for each second, however many logins fail.
    """
    moment = Window.partitionBy("user_id", "us").orderBy(*POSITION)
    first = (logins.where("failed").select("user_id", "us", *POSITION)
             .withColumn("_nth", F.row_number().over(moment)).where(F.col("_nth") <= failures).drop("_nth"))
    return (first.repartition("user_id").sortWithinPartitions("user_id", "us", *POSITION)
            .mapInArrow(lambda batches: _locking(batches, failures, span_us), first.schema))


def lockout_policy_replay(spark: SparkSession, tables_dir: str, failures: int = 5,
                          span_us: int = 10 * MINUTE_US) -> DataFrame:
    """Every lock that a lockout rule would have set, with the failed and the
    successful logins it would have refused.

    The rule: ``failures`` failed logins of a user within ``span_us`` lock the
    account for ``span_us``.  Refused logins do not count as failures, and
    successes reset nothing.  Logins of one moment follow each other by
    partition and offset.
    """
    logins = (parsed_logs(spark, tables_dir, ["user_id", "event_time", "action"],
                          where=F.col("action").isin(FAILED, SUCCEEDED))
              .select("user_id", epoch_micros("event_time").alias("us"), *POSITION,
                      (F.col("action") == F.lit(FAILED)).alias("failed"))
              # Read twice below; the log is parsed once.
              .checkpoint())
    order = ["us", *POSITION]
    until = F.col("us") + F.lit(span_us)
    # Joined span by span, so a busy user is spread over the spans of the log.
    locks = account_locks(logins, failures, span_us).select(
        "user_id", F.struct(*order).alias("_lock"), until.alias("_until"),
        F.explode(F.sequence(F.floor(F.col("us") / F.lit(span_us)),
                             F.floor((until - 1) / F.lit(span_us)))).alias("_span"))
    # The locking failure itself is found too, so a lock that refused nothing stays.
    return (logins.withColumn("_span", F.floor(F.col("us") / F.lit(span_us))).join(locks, ["user_id", "_span"])
            .where((F.struct(*order) >= F.col("_lock")) & (F.col("us") < F.col("_until")))
            .groupBy("user_id", F.timestamp_micros("_lock.us").alias("locked_at"))
            .agg((F.count_if("failed") - 1).alias("refused_failures"),
                 F.count_if(~F.col("failed")).alias("refused_successes")))
