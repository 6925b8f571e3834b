"""Failed-login detection and login reports over the log-line topic.

Two notions of a failure exist side by side:

* the text search of the streaming detector: any line containing
  ``login failed``, keyed by the text before the first ``|``;
* parsed failures: well-formed lines whose action field is exactly
  ``login failed``, keyed by the clean user name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.logs import FAILED, SUCCEEDED, first_field
from streamtally.functions.messages import (
    DEFAULT_CHANNEL, DEFAULT_RECIPIENT, EMAIL_SENDER, alert_text, email_body, email_subject,
)
from streamtally.functions.time import (
    HOUR_US, MINUTE_US, SECOND_US, DAY_US, bucket_start_ms, bucket_start_ts, epoch_micros,
    floor_to, ntz_epoch_micros, utc_day, utc_day_of_ms,
)
from streamtally.operators.components import linked_groups
from streamtally.operators.counting import (
    WINDOW_US, expand_updates, route, running_totals, window_count,
)
from streamtally.operators.prefix import blocked_running, with_stream_time
from streamtally.operators.records import distinct_records
from streamtally.operators.sessions import gap_sessions
from streamtally.plans.common import (
    FAILURE_TEXT, LOG_FIELDS, failed_logins, parsed_logs, text_failures, topic_values,
    well_formed_logs, work_dir,
)
from streamtally.sources.tables import read_table


# ---------------------------------------------------------------- routed updates

def routed_updates(counts: DataFrame, keys: list[str], alert_above: int = 1,
                   email_above: int = 0) -> DataFrame:
    """Per-record update stream of grouped failure counts, with routes.

    ``counts`` holds ``n`` per group; the result has one row per update with
    counts 1..n and the route of each.
    """
    ups = expand_updates(counts, keys, total="n")
    return ups.withColumn("route", route("count", alert_above, email_above))


def failure_window_counts(spark: SparkSession, tables_dir: str,
                          window_us: int = WINDOW_US) -> DataFrame:
    """Text-search failures per (key, time_window): ``key, time_window, n``."""
    return window_count(text_failures(spark, tables_dir), ["key"], "timestamp", window_us, "n")


def failed_login_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count update of the failed-login detector, routed (batch form)."""
    counts = failure_window_counts(spark, tables_dir)
    return routed_updates(counts, ["key", "time_window"]).select(
        "key", "time_window", "count", "route")


def alert_outbox(counts: DataFrame, channel: str = DEFAULT_CHANNEL,
                 alert_above: int = 1) -> DataFrame:
    """Alert rows from failure totals per (key, time_window) in column ``n``:
    one message per update above the alert threshold."""
    ups = expand_updates(counts, ["key", "time_window"], total="n")
    return (ups.where(F.col("count") > F.lit(alert_above))
            .select("key", "time_window", "count",
                    alert_text(F.col("key"), F.col("count"), channel).alias("message")))


def email_outbox(counts: DataFrame, recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    """E-mail rows from failure totals per (key, time_window).

    Under per-record updates only the first failure of a window reaches the
    e-mail route, so this needs no expansion: one row per (key, window).
    """
    first = counts.select("key", "time_window", F.lit(1).cast("long").alias("count"))
    return first.select(
        "key", "time_window", "count",
        F.lit(EMAIL_SENDER).alias("sender"),
        F.lit(recipient).alias("recipient"),
        email_subject(F.col("count")).alias("subject"),
        email_body(F.col("key"), F.col("count")).alias("body"),
    )


def alert_messages(spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL,
                   alert_above: int = 1) -> DataFrame:
    """The alert outbox: one message per update above the alert threshold."""
    return alert_outbox(failure_window_counts(spark, tables_dir), channel, alert_above)


def email_messages(spark: SparkSession, tables_dir: str,
                   recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    """The e-mail outbox: one message per update on the e-mail route."""
    return email_outbox(failure_window_counts(spark, tables_dir), recipient)


def alert_summary_per_key_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notifications per user key and UTC day: windows, alert windows, e-mails,
    alerts and the first alerted window.  Computed from window totals, so no
    update row is materialized."""
    counts = failure_window_counts(spark, tables_dir)
    return (counts.withColumn("day", utc_day_of_ms("time_window"))
            .groupBy("key", "day")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count(F.when(F.col("n") >= 2, 1)).alias("alert_windows"),
                 F.count(F.lit(1)).alias("emails"),
                 F.sum(F.col("n") - 1).alias("alerts"),
                 F.min(F.when(F.col("n") >= 2, F.col("time_window"))).alias("first_alert")))


def coalesced_failure_updates(spark: SparkSession, tables_dir: str,
                              commit_us: int = SECOND_US) -> DataFrame:
    """Updates as commits coalesce them: per commit interval, the new total of
    every (key, window) that changed in it, with its route."""
    fails = text_failures(spark, tables_dir).withColumn(
        "time_window", bucket_start_ms("timestamp", WINDOW_US))
    per_commit = (fails.withColumn("commit_end", F.timestamp_micros(
        floor_to(epoch_micros("timestamp"), commit_us) + F.lit(commit_us)))
        .groupBy("key", "time_window", "commit_end").agg(F.count(F.lit(1)).alias("m")))
    totals = running_totals(per_commit, ["key", "time_window"], "commit_end", "m")
    return totals.select("commit_end", "key", "time_window", "count",
                         route("count").alias("route"))


def late_failure_count(spark: SparkSession, tables_dir: str, retention_us: int = DAY_US) -> DataFrame:
    """Event-time failure counts per (key, window) that drop records arriving
    after their window has been closed for the retention period.

    Stream time is the running maximum timestamp per partition in offset
    order, computed in offset blocks (see ``with_stream_time``).
    """
    recs = topic_values(spark, tables_dir, "loglines")
    is_fail = F.col("text").contains(FAILURE_TEXT)
    narrow = distinct_records(recs.select(
        "topic", "partition", "offset", "timestamp", is_fail.alias("_fail"),
        F.when(is_fail, first_field("text")).alias("key")))
    timed = with_stream_time(narrow)
    fails = (timed.where(F.col("_fail"))
             .withColumn("time_window", bucket_start_ms("timestamp", WINDOW_US)))
    window_end_us = F.col("time_window") * F.lit(1000) + F.lit(WINDOW_US)
    late = window_end_us <= epoch_micros("stream_time") - F.lit(retention_us)
    kept = fails.where(~F.coalesce(late, F.lit(False)))
    return kept.groupBy("key", "time_window").agg(F.count(F.lit(1)).alias("count"))


def event_failed_login_updates(spark: SparkSession, tables_dir: str,
                               failure_type: str = "error") -> DataFrame:
    """Failed-login routing over an event table with a one-day window.

    Events of ``failure_type`` are failures, keyed like a rendered log line's
    first field (``user_id: u<id> ``); ``ts`` is UTC wall-clock time.
    """
    ev = read_table(spark, tables_dir, "events")
    fails = (ev.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()
                      & (F.col("event_type") == F.lit(failure_type)))
             .select(F.format_string("user_id: u%d ", F.col("user_id")).alias("key"),
                     (F.floor(ntz_epoch_micros(F.col("ts").cast("timestamp_ntz")) / F.lit(DAY_US))
                      * F.lit(86_400_000)).cast("long").alias("time_window")))
    counts = fails.groupBy("key", "time_window").agg(F.count(F.lit(1)).alias("n"))
    return routed_updates(counts, ["key", "time_window"]).select(
        "key", "time_window", "count", "route")


# ---------------------------------------------------------------- parsed-line reports

def quarantine_malformed(parsed: DataFrame, quarantine_path: str) -> None:
    """Write the records that do not fit the log format, with their raw
    value, to a quarantine table."""
    (parsed.where(~F.col("well_formed"))
     .select("topic", "partition", "offset", "timestamp", "raw_value")
     .write.mode("overwrite").parquet(quarantine_path))


def parse_log_lines(spark: SparkSession, tables_dir: str,
                    quarantine_path: str | None = None) -> DataFrame:
    """Every record with its five fields and event time; malformed lines are
    flagged (fields null) and written with their raw value to a quarantine
    table."""
    parsed = parsed_logs(spark, tables_dir, LOG_FIELDS)
    if quarantine_path is None:
        quarantine_path = work_dir(spark, "log-quarantine")
    quarantine_malformed(parsed, quarantine_path)
    return parsed.select("partition", "offset", "user_id", "event_time", "ip_address", "action",
                         "message", (~F.col("well_formed")).alias("malformed"))


def parsed_failed_login_updates(spark: SparkSession, tables_dir: str,
                                quarantine_path: str | None = None) -> DataFrame:
    """Routing on parsed fields: failures by action, keyed by clean user name,
    windowed by event time; malformed records go to quarantine."""
    if quarantine_path is None:
        quarantine_path = work_dir(spark, "log-quarantine")
    quarantine_malformed(parsed_logs(spark, tables_dir, ["well_formed", "raw_value"],
                                     where=~F.col("well_formed")), quarantine_path)
    fails = failed_logins(spark, tables_dir, ["user_id", "event_time"])
    counts = window_count(fails, ["user_id"], "event_time", WINDOW_US, "n")
    return routed_updates(counts, ["user_id", "time_window"]).select(
        "user_id", "time_window", "count", "route")


def daily_failures_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed logins per user and UTC day of event time, with distinct addresses."""
    return (failed_logins(spark, tables_dir)
            .groupBy("user_id", utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("ip_address").alias("distinct_ips")))


def top_failing_users(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The users with the most failed logins, ties by user id (code-point order)."""
    per_user = failed_logins(spark, tables_dir, ["user_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("failures"))
    best = per_user.orderBy(F.desc("failures"), F.asc("user_id")).limit(top)
    w = Window.orderBy(F.desc("failures"), F.asc("user_id"))
    return best.select(F.row_number().over(w).alias("rank"), "user_id", "failures")


def failures_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed logins per source address, with distinct users and first/last failure."""
    return (failed_logins(spark, tables_dir).groupBy("ip_address")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("user_id").alias("distinct_users"),
                 F.min("event_time").alias("first_seen"),
                 F.max("event_time").alias("last_seen")))


_IPV4 = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def ipv4_numbers(ip: Column | str) -> Column:
    """The four numbers of a dotted IPv4 address as ``array<int>``, or null
    when it is not one.

    Each part is decimal digits only with a value of 0 to 255; leading zeros
    are allowed and dropped.  One pattern test and one split per address.
    """
    c = F.col(ip) if isinstance(ip, str) else ip
    trimmed = F.transform(F.split(c, r"\."), lambda p: F.regexp_replace(p, r"^0+(?=[0-9])", ""))
    numbers = F.transform(trimmed, lambda p: F.when(F.length(p) <= 3, p.cast("int")))
    valid = c.rlike(_IPV4) & F.forall(numbers, lambda n: n.isNotNull() & (n <= 255))
    return F.when(valid, numbers)


def failures_per_subnet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed logins per IPv4 /24 network, with distinct addresses and users.

    Addresses are parsed once into their numbers; the /24 label and the
    32-bit address value are built from that array in a later step.
    """
    fails = failed_logins(spark, tables_dir, ["user_id", "ip_address"])
    nums = (fails.select("user_id", ipv4_numbers("ip_address").alias("_n"))
            .where(F.col("_n").isNotNull()))
    n = [F.col("_n")[i].cast("long") for i in range(4)]
    with_net = nums.select(
        "user_id",
        F.format_string("%d.%d.%d.0/24", n[0], n[1], n[2]).alias("subnet"),
        (n[0] * F.lit(1 << 24) + n[1] * F.lit(1 << 16) + n[2] * F.lit(1 << 8) + n[3]).alias("ip"),
    )
    return (with_net.groupBy("subnet")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("ip").alias("distinct_ips"),
                 F.countDistinct("user_id").alias("distinct_users")))


def user_login_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: logins, failures, failure ratio, distinct addresses, first and last login."""
    is_fail = (F.col("action") == F.lit(FAILED)).cast("long")
    return (well_formed_logs(spark, tables_dir).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("logins"),
                 F.sum(is_fail).alias("failures"),
                 F.countDistinct("ip_address").alias("distinct_ips"),
                 F.min("event_time").alias("first_login"),
                 F.max("event_time").alias("last_login"))
            .select("user_id", "logins", "failures",
                    (F.col("failures") / F.col("logins")).alias("failure_ratio"),
                    "distinct_ips", "first_login", "last_login"))


def success_after_failures(spark: SparkSession, tables_dir: str, threshold: int = 3,
                           span_us: int = 10 * MINUTE_US) -> DataFrame:
    """Successful logins preceded by at least ``threshold`` failed logins of the
    same user within ``span_us`` before it.

    Failures are first added up per user and moment, so an attack is one row
    each moment, however many logins fail.  Rows are then clustered by (user,
    span-sized time bucket); failures are also copied into the next bucket, so
    every success finds all failures of its look-back span in its own cluster.
    A range frame adds them up.
    """
    logs = parsed_logs(spark, tables_dir, where=F.col("action").isin(FAILED, SUCCEEDED))
    # Failures lose their position and address here, so they fall into one group.
    success = [F.when(F.col("action") == F.lit(SUCCEEDED), F.col(c)).alias(c) for c in ("partition", "offset", "ip_address")]
    moments = (logs.groupBy("user_id", "event_time", *success)
               .agg(F.count_if(F.col("action") == F.lit(FAILED)).alias("_fails"))
               .withColumn("_us", epoch_micros("event_time")))
    bucket = F.floor(F.col("_us") / F.lit(span_us))
    both = moments.withColumn("_b", F.explode(F.sequence(bucket, bucket + (F.col("_fails") > 0).cast("int"))))
    w = Window.partitionBy("user_id", "_b").orderBy("_us").rangeBetween(-span_us, -1)
    counted = both.withColumn("prior_failures", F.sum("_fails").over(w))
    return (counted.where((F.col("_fails") == 0)
                          & (F.coalesce("prior_failures", F.lit(0)) >= threshold))
            .select("partition", "offset", "user_id", "event_time", "ip_address", "prior_failures"))


def failure_sessions(spark: SparkSession, tables_dir: str, gap_us: int = 60 * SECOND_US) -> DataFrame:
    """Each user's failed logins grouped into sessions split by gaps over ``gap_us``."""
    fails = failed_logins(spark, tables_dir, ["user_id", "event_time"])
    s = gap_sessions(fails, ["user_id"], "event_time", gap_us)
    return s.select("user_id", "session_start", "session_end", F.col("events").alias("failures"))


def attacked_accounts_report(spark: SparkSession, tables_dir: str, min_users: int = 5,
                             gap_us: int = 10 * MINUTE_US) -> DataFrame:
    """Accounts tried by attacking addresses, with failures and successes.

    An address attacks while it fails logins for at least ``min_users`` users
    with no gap over ``gap_us``; successes up to that long after the last
    failure count too.  They mark accounts that may have to be locked.
    """
    logins = (parsed_logs(spark, tables_dir, where=F.col("action").isin(FAILED, SUCCEEDED))
              .select("ip_address", "user_id", "event_time", (F.col("action") == F.lit(FAILED)).alias("failed"),
                      F.floor(epoch_micros("event_time") / F.lit(HOUR_US)).alias("_hour"))
              # Read twice below; the log is parsed once.
              .checkpoint())
    groups = gap_sessions(logins.where("failed"), ["ip_address"], "event_time", gap_us)
    until = epoch_micros("session_end") + F.lit(gap_us)
    # Joined hour by hour, so a busy address is spread over its hours.
    spans = (groups.where(F.col("events") >= min_users)
             .select("ip_address", F.col("session_start").alias("attack_start"), until.alias("_until"),
                     F.explode(F.sequence(F.floor(epoch_micros("session_start") / F.lit(HOUR_US)),
                                          F.floor(until / F.lit(HOUR_US)))).alias("_hour")))
    tried = (logins.join(spans, ["ip_address", "_hour"])
             .where((F.col("event_time") >= F.col("attack_start"))
                    & (epoch_micros("event_time") <= F.col("_until")))
             .groupBy("ip_address", "attack_start", "user_id")
             .agg(F.count_if("failed").alias("failures"), F.count_if(~F.col("failed")).alias("successes")))
    users = tried.groupBy("ip_address", "attack_start").agg(F.count_if(F.col("failures") > 0).alias("users"))
    attacks = users.where(F.col("users") >= min_users).select("ip_address", "attack_start")
    return tried.join(attacks, ["ip_address", "attack_start"], "left_semi")


def sliding_failure_count(spark: SparkSession, tables_dir: str, size: str = "60 seconds",
                          slide: str = "10 seconds") -> DataFrame:
    """Failed logins per user in sliding windows (each failure falls in size/slide windows)."""
    return (failed_logins(spark, tables_dir, ["user_id", "event_time"])
            .groupBy("user_id", F.window("event_time", size, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "failures"))


def spraying_ips(spark: SparkSession, tables_dir: str, min_users: int = 5,
                 window_us: int = 10 * MINUTE_US) -> DataFrame:
    """Addresses failing logins for at least ``min_users`` distinct users in one
    tumbling window: a password-spraying signal."""
    return (failed_logins(spark, tables_dir)
            .groupBy("ip_address", bucket_start_ts("event_time", window_us).alias("window_start"))
            .agg(F.countDistinct("user_id").alias("distinct_users"),
                 F.count(F.lit(1)).alias("failures"))
            .where(F.col("distinct_users") >= min_users))


def approx_distinct_users_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per UTC hour of event time, within 5% of the exact number
    in every hour.

    Counted exactly in two groupings: (hour, user) pairs first, with partial
    aggregation before the shuffle, then pairs per hour.  A hashing sketch
    would be smaller per group but can miss by more than 5% in hours with
    few users, where one register collision already costs a user.
    """
    pairs = (well_formed_logs(spark, tables_dir, ["event_time", "user_id"])
             .select(bucket_start_ts("event_time", HOUR_US).alias("hour_start"), "user_id")
             .distinct())
    return pairs.groupBy("hour_start").agg(F.count(F.lit(1)).cast("double").alias("distinct_users"))


def user_ip_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users clustered by failing logins from shared addresses (transitively)."""
    edges = failed_logins(spark, tables_dir, ["user_id", "ip_address"]).select("user_id", "ip_address")
    labels = linked_groups(edges, "user_id", "ip_address")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("user_id", F.col("label").alias("cluster"),
                                               "cluster_size")


def user_hour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and UTC hour of event time with a well-formed line: attempts,
    failures and distinct addresses.

    The log is parsed and de-duplicated once here; the result (at most one
    row per user and hour, far smaller than the log) is checkpointed to the
    session's checkpoint folder, so the models that read it several times
    do not parse the log again and a lost executor does not recompute it.
    """
    wf = well_formed_logs(spark, tables_dir, ["event_time", "user_id", "action", "ip_address"])
    feats = (wf.groupBy("user_id", bucket_start_ts("event_time", HOUR_US).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.sum((F.col("action") == F.lit(FAILED)).cast("long")).alias("failures"),
                  F.countDistinct("ip_address").alias("distinct_ips")))
    return feats.checkpoint()


def _hour_span(feats: DataFrame, *extra: Column):
    """One row from the user-hour features: ``h``, the number of UTC hours
    from the first to the last hour holding a line, plus ``extra`` aggregates."""
    hours = F.floor(epoch_micros("hour_start") / F.lit(HOUR_US))
    return feats.agg((F.max(hours) - F.min(hours) + F.lit(1)).alias("h"), *extra).first()


def user_failure_baseline(spark: SparkSession, tables_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Hours whose failure count exceeds the user's mean plus ``sigmas`` standard
    deviations, over all hours of the log (zero hours included).

    Zero hours never need a row: mean and variance come from the sums of
    c and c squared over the non-zero hours and the hour count.  The window
    per user holds at most one row per hour of the log.
    """
    feats = user_hour_features(spark, tables_dir)
    n_hours = _hour_span(feats)["h"]
    per_hour = feats.where(F.col("failures") > 0).select("user_id", "hour_start", "failures")
    w = Window.partitionBy("user_id")
    mean = F.sum("failures").over(w) / n_hours
    second = F.sum(F.col("failures") * F.col("failures")).over(w) / n_hours
    stats = per_hour.withColumn("mean", mean).withColumn(
        "stddev", F.sqrt(F.greatest(second - F.col("mean") * F.col("mean"), F.lit(0.0))))
    return (stats.where(F.col("failures") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
            .select("user_id", "hour_start", "failures", "mean", "stddev"))


def poisson_surprise(observed: Column, rate: Column) -> Column:
    """How surprising ``observed`` events are for a Poisson ``rate``, in nats.

    The Chernoff bound of the upper tail, ``x ln(x / rate) - x + rate`` for
    ``x > rate`` (zero otherwise): ``P(X >= x) <= exp(-surprise)``.
    """
    x = observed.cast("double")
    return F.when(x > rate, x * F.log(x / rate) - x + rate).otherwise(F.lit(0.0))


def login_anomaly_model(spark: SparkSession, tables_dir: str, threshold: float = 10.0,
                        prior_hours: float = 24.0) -> DataFrame:
    """Per-user model of normal hourly login behaviour and an anomaly score per user-hour.

    Features per user-hour: attempts, failures and distinct addresses.  The
    model gives every user an hourly rate per feature, learned over all hours
    of the log (idle hours count as zero) and shrunk towards the population's
    rate with a weight of ``prior_hours`` pseudo hours, so a user seen only
    once is judged mostly by what is normal for everyone.  An hour's score is
    the largest Poisson surprise of its three features
    (:func:`poisson_surprise`); it is anomalous above ``threshold`` nats,
    a tail probability below about ``exp(-threshold)``.

    Training is a grouped aggregation over the checkpointed user-hour
    features (:func:`user_hour_features`) and scoring one join with the
    per-user model, all of it distributed; only one row of population
    totals and the hour span reach the driver.
    """
    feats = user_hour_features(spark, tables_dir)
    names = ["attempts", "failures", "distinct_ips"]
    population = _hour_span(feats, F.countDistinct("user_id").alias("users"),
                            *[F.sum(f).alias(f"{f}_all") for f in names])
    if population["h"] is None:
        population = dict.fromkeys(["h", "users", *[f"{f}_all" for f in names]], 1)
    n_hours = population["h"]
    per_user = feats.groupBy("user_id").agg(*[F.sum(f).alias(f"{f}_total") for f in names])
    model = per_user.select(
        "user_id",
        *[((F.col(f"{f}_total")
            + F.lit(prior_hours * population[f"{f}_all"] / (population["users"] * n_hours)))
           / F.lit(n_hours + prior_hours)).alias(f"{f}_rate") for f in names])
    scored = feats.join(model, "user_id")
    score = F.greatest(*[poisson_surprise(F.col(f), F.col(f"{f}_rate")) for f in names])
    return scored.select(
        "user_id", "hour_start", "attempts", "failures", "distinct_ips",
        F.col("failures_rate").alias("expected_failures"),
        score.alias("score"),
    ).withColumn("anomalous", F.col("score") > F.lit(threshold))


def longest_failure_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's longest run of consecutive failed logins without a success.

    Lines are ordered by event time, partition and offset.  A streak is
    identified by the number of successes before it, a running count that is
    computed per (user, hour) block and carried across blocks, so a busy
    user's history is not sorted in one task.
    """
    wf = (well_formed_logs(spark, tables_dir, ["user_id", "event_time", "action"])
          .where(F.col("action").isin(FAILED, SUCCEEDED))
          .withColumn("_succ", (F.col("action") == F.lit(SUCCEEDED)).cast("long"))
          .withColumn("_us", epoch_micros("event_time")))
    block = F.floor(F.col("_us") / F.lit(HOUR_US))
    numbered = blocked_running(wf, ["user_id"], block, ["_us", "partition", "offset"],
                               "_succ", "_streak_id", how="sum", inclusive=True)
    streaks = (numbered.where(F.col("_succ") == 0)
               .groupBy("user_id", "_streak_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("start")))
    best = streaks.groupBy("user_id").agg(
        F.max(F.struct(F.col("n"), F.negative(epoch_micros("start")).alias("neg"))).alias("b"))
    return best.select("user_id", F.col("b.n").alias("longest_streak"),
                       F.timestamp_micros(F.negative(F.col("b.neg"))).alias("streak_start"))


def clock_skew_report(spark: SparkSession, tables_dir: str, threshold_s: int = 60) -> DataFrame:
    """Well-formed lines whose own timestamp is more than ``threshold_s`` seconds
    away from the record timestamp (cut to whole seconds)."""
    skew = F.unix_seconds("event_time") - F.floor(epoch_micros("timestamp") / F.lit(SECOND_US))
    return (well_formed_logs(spark, tables_dir, ["user_id", "event_time"])
            .withColumn("skew_seconds", skew.cast("long"))
            .where(F.abs("skew_seconds") > threshold_s)
            .select("partition", "offset", "user_id", "event_time",
                    F.col("timestamp").alias("record_time"), "skew_seconds"))


def login_outcomes_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of record time: records, malformed lines, failed and
    successful logins and other actions."""
    p = parsed_logs(spark, tables_dir, ["well_formed", "action"])
    ok = F.col("well_formed")
    return (p.groupBy(bucket_start_ts("timestamp", HOUR_US).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(~ok, 1)).alias("malformed"),
                 F.count(F.when(ok & (F.col("action") == F.lit(FAILED)), 1)).alias("failed"),
                 F.count(F.when(ok & (F.col("action") == F.lit(SUCCEEDED)), 1)).alias("succeeded"),
                 F.count(F.when(ok & ~F.col("action").isin(FAILED, SUCCEEDED), 1)).alias("other")))


def notification_delivery(spark: SparkSession, tables_dir: str,
                          alert_channel=None, email_channel=None) -> DataFrame:
    """Deliver the alert and e-mail outboxes exactly once and return the ledger.

    A later delivery with the same ledger sends only what is new.  Without
    senders the bodies are logged.
    """
    from streamtally.sinks.delivery import deliver, read_ledger
    ledger = work_dir(spark, "delivery-ledger")
    # Both outboxes derive from the failure totals; they are computed once
    # and checkpointed, so the deliveries do not read the log again.
    counts = failure_window_counts(spark, tables_dir).checkpoint()
    alerts = alert_outbox(counts)
    emails = email_outbox(counts)
    deliver(alerts, "alert", ledger, alert_channel)
    deliver(emails, "email", ledger, email_channel)
    return read_ledger(spark, ledger).select("notification_id", "route", "key", "time_window",
                                             "count", "status", "delivered_at")
