"""Queries whose result is an estimate or has no plain-SQL statement, checked
against exact or brute-force versions on the real tables."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from support import duck_views, union_find
from streamtally.plans import jobs, logins, words
from streamtally.plans.common import failed_logins, text_records, text_tokens, well_formed_logs
from streamtally.operators.counting import with_time_window


def test_distinct_users_per_hour_within_five_percent(spark, small_dir):
    est = {r.hour_start: r.distinct_users
           for r in logins.approx_distinct_users_per_hour(spark, small_dir).collect()}
    exact = {r.hour_start: r.n for r in well_formed_logs(spark, small_dir)
             .groupBy(F.date_trunc("hour", "event_time").alias("hour_start"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys() and exact
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_distinct_words_per_window_within_five_percent(spark, small_dir):
    est = {r.time_window: r.distinct_words
           for r in words.approx_distinct_words_per_window(spark, small_dir).collect()}
    exact = {r.time_window: r.n for r in with_time_window(text_tokens(spark, small_dir))
             .groupBy("time_window").agg(F.countDistinct("word").alias("n")).collect()}
    assert est.keys() == exact.keys() and exact
    assert all(abs(est[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_line_length_quantiles_hold_rank_bound(spark, small_dir):
    row = words.approx_line_length_quantiles(spark, small_dir).first()
    lengths = sorted(r.n for r in text_records(spark, small_dir, "textlines")
                     .select(F.char_length("text").alias("n")).collect())
    n = len(lengths)
    assert row.lines == n and row.max_chars == lengths[-1]
    for f, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        positions = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert positions and min(abs(p - f * n) for p in positions) <= 0.01 * n + 1


def test_user_ip_clusters_match_union_find(spark, tiny_dir):
    edges = [(r.user_id, r.ip_address) for r in
             failed_logins(spark, tiny_dir, ["user_id", "ip_address"]).collect()]
    want = union_find(edges)
    got = {r.user_id: (r.cluster, r.cluster_size)
           for r in logins.user_ip_clusters(spark, tiny_dir).collect()}
    sizes = Counter(want.values())
    assert got == {u: (c, sizes[c]) for u, c in want.items()}


def test_anomaly_model_scores_every_active_user_hour(spark, tiny_dir):
    scored = logins.login_anomaly_model(spark, tiny_dir)
    rows = scored.collect()
    hours = well_formed_logs(spark, tiny_dir).select(
        "user_id", F.date_trunc("hour", "event_time").alias("h")).distinct().count()
    assert len(rows) == hours > 0
    assert all(math.isfinite(r.score) for r in rows)
    flagged = [r for r in rows if r.anomalous]
    assert flagged and all(r.score > 10.0 for r in flagged)
    assert all(not r.anomalous for r in rows if r.score <= 10.0)
    # A single quiet login is never anomalous; the busiest failure hour is.
    assert not any(r.anomalous for r in rows if r.attempts == 1)
    busiest = max(rows, key=lambda r: r.failures)
    assert busiest.anomalous


def test_notification_delivery_is_exactly_once(spark, tiny_dir):
    ledger = logins.notification_delivery(spark, tiny_dir)
    n = ledger.count()
    assert n == ledger.select("notification_id").distinct().count()
    expected = logins.alert_messages(spark, tiny_dir).count() + \
        logins.email_messages(spark, tiny_dir).count()
    assert n == expected > 0
    assert {r.status for r in ledger.select("status").distinct().collect()} == {"logged"}


def test_processing_time_count_keeps_word_totals(spark, tiny_dir):
    got = {r.word: r.n for r in jobs.processing_time_word_count(spark, tiny_dir)
           .groupBy("word").agg(F.sum("count").alias("n")).collect()}
    con = duck_views(tiny_dir)
    want = {r.word: r["count"] for r in words.total_word_frequency(spark, tiny_dir).collect()}
    assert got == want and con is not None
