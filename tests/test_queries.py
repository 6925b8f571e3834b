"""Every query with a reference SQL statement gives the same rows as that
statement run in DuckDB over the same tables; plus order and coverage checks
that a multiset comparison cannot make."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_root, duck_views
from streamtally.plans import attacks, feeds, jobs, logins, search, store, topics, words
from streamtally.plans import (
    attacks_sql, feeds_sql, jobs_sql, logins_sql, search_sql, store_sql, topics_sql, words_sql,
)

QUERIES = [
    ("windowed_word_count", words.windowed_word_count, words_sql.WINDOWED_WORD_COUNT_SQL),
    ("tokenizer_job", jobs.tokenizer_job, jobs_sql.TOKENIZER_JOB_SQL),
    ("word_count_job", jobs.word_count_job, jobs_sql.WORD_COUNT_JOB_SQL),
    ("word_count_reseed_job", jobs.word_count_reseed_job, jobs_sql.WORD_COUNT_RESEED_JOB_SQL),
    ("text_word_count_job", jobs.text_word_count_job, jobs_sql.TEXT_WORD_COUNT_JOB_SQL),
    ("inbox_word_count_job", jobs.inbox_word_count_job, jobs_sql.INBOX_WORD_COUNT_JOB_SQL),
    ("failed_login_job", jobs.failed_login_job, jobs_sql.FAILED_LOGIN_JOB_SQL),
    ("login_notification_job", jobs.login_notification_job, jobs_sql.LOGIN_NOTIFICATION_JOB_SQL),
    ("topic_archive_job", jobs.topic_archive_job, jobs_sql.TOPIC_ARCHIVE_JOB_SQL),
    ("text_file_feed_job", feeds.text_file_feed_job, feeds_sql.TEXT_FILE_FEED_JOB_SQL),
    ("log_feed_job", feeds.log_feed_job, feeds_sql.LOG_FEED_JOB_SQL),
    ("windowed_counts_report", store.windowed_counts_report, store_sql.WINDOWED_COUNTS_REPORT_SQL),
    ("daily_failures_per_user", logins.daily_failures_per_user, logins_sql.DAILY_FAILURES_PER_USER_SQL),
    ("top_failing_users", logins.top_failing_users, logins_sql.TOP_FAILING_USERS_SQL),
    ("failures_per_ip", logins.failures_per_ip, logins_sql.FAILURES_PER_IP_SQL),
    ("failures_per_subnet", logins.failures_per_subnet, logins_sql.FAILURES_PER_SUBNET_SQL),
    ("user_login_profile", logins.user_login_profile, logins_sql.USER_LOGIN_PROFILE_SQL),
    ("success_after_failures", logins.success_after_failures, logins_sql.SUCCESS_AFTER_FAILURES_SQL),
    ("failure_sessions", logins.failure_sessions, logins_sql.FAILURE_SESSIONS_SQL),
    ("attacked_accounts_report", logins.attacked_accounts_report, logins_sql.ATTACKED_ACCOUNTS_REPORT_SQL),
    ("sliding_failure_count", logins.sliding_failure_count, logins_sql.SLIDING_FAILURE_COUNT_SQL),
    ("spraying_ips", logins.spraying_ips, logins_sql.SPRAYING_IPS_SQL),
    ("user_failure_baseline", logins.user_failure_baseline, logins_sql.USER_FAILURE_BASELINE_SQL),
    ("longest_failure_streak", logins.longest_failure_streak, logins_sql.LONGEST_FAILURE_STREAK_SQL),
    ("parse_log_lines", logins.parse_log_lines, logins_sql.PARSE_LOG_LINES_SQL),
    ("coalesced_failure_updates", logins.coalesced_failure_updates, logins_sql.COALESCED_FAILURE_UPDATES_SQL),
    ("late_failure_count", logins.late_failure_count, logins_sql.LATE_FAILURE_COUNT_SQL),
    ("alert_messages", logins.alert_messages, logins_sql.ALERT_MESSAGES_SQL),
    ("email_messages", logins.email_messages, logins_sql.EMAIL_MESSAGES_SQL),
    ("event_failed_login_updates", logins.event_failed_login_updates, logins_sql.EVENT_FAILED_LOGIN_UPDATES_SQL),
    ("clock_skew_report", logins.clock_skew_report, logins_sql.CLOCK_SKEW_REPORT_SQL),
    ("login_outcomes_per_hour", logins.login_outcomes_per_hour, logins_sql.LOGIN_OUTCOMES_PER_HOUR_SQL),
    ("alert_summary_per_key_day", logins.alert_summary_per_key_day, logins_sql.ALERT_SUMMARY_PER_KEY_DAY_SQL),
    ("parsed_failed_login_updates", logins.parsed_failed_login_updates, logins_sql.PARSED_FAILED_LOGIN_UPDATES_SQL),
    ("consumer_lag", topics.consumer_lag, topics_sql.CONSUMER_LAG_SQL),
    ("topic_partition_stats", topics.topic_partition_stats, topics_sql.TOPIC_PARTITION_STATS_SQL),
    ("stored_counts_integrity", store.stored_counts_integrity, store_sql.STORED_COUNTS_INTEGRITY_SQL),
    ("reconcile_stored_counts", store.reconcile_stored_counts, store_sql.RECONCILE_STORED_COUNTS_SQL),
    ("late_record_report", topics.late_record_report, topics_sql.LATE_RECORD_REPORT_SQL),
    ("retry_duplicate_report", topics.retry_duplicate_report, topics_sql.RETRY_DUPLICATE_REPORT_SQL),
    ("count_regressions", store.count_regressions, store_sql.COUNT_REGRESSIONS_SQL),
    ("lost_count_recovery_job", store.lost_count_recovery_job, store_sql.LOST_COUNT_RECOVERY_JOB_SQL),
    ("replayed_batches", store.replayed_batches, store_sql.REPLAYED_BATCHES_SQL),
    ("word_topic_quarantine", topics.word_topic_quarantine, topics_sql.WORD_TOPIC_QUARANTINE_SQL),
    ("textline_quality_report", topics.textline_quality_report, topics_sql.TEXTLINE_QUALITY_REPORT_SQL),
    ("word_first_seen", words.word_first_seen, words_sql.WORD_FIRST_SEEN_SQL),
    ("vocabulary_growth", words.vocabulary_growth, words_sql.VOCABULARY_GROWTH_SQL),
    ("windowed_bigram_count", words.windowed_bigram_count, words_sql.WINDOWED_BIGRAM_COUNT_SQL),
    ("approx_top_words", words.approx_top_words, words_sql.APPROX_TOP_WORDS_SQL),
    ("coalesced_word_updates", words.coalesced_word_updates, words_sql.COALESCED_WORD_UPDATES_SQL),
    ("late_word_count", words.late_word_count, words_sql.LATE_WORD_COUNT_SQL),
    ("upsert_window_counts", store.upsert_window_counts, store_sql.UPSERT_WINDOW_COUNTS_SQL),
    ("result_table_versions_job", store.result_table_versions_job, store_sql.RESULT_TABLE_VERSIONS_JOB_SQL),
    ("document_word_count", words.document_word_count, words_sql.DOCUMENT_WORD_COUNT_SQL),
    ("line_tally", feeds.line_tally, feeds_sql.LINE_TALLY_SQL),
    ("total_word_frequency", words.total_word_frequency, words_sql.TOTAL_WORD_FREQUENCY_SQL),
    ("top_words_per_window", store.top_words_per_window, store_sql.TOP_WORDS_PER_WINDOW_SQL),
    ("hourly_word_rollup", store.hourly_word_rollup, store_sql.HOURLY_WORD_ROLLUP_SQL),
    ("trending_words", words.trending_words, words_sql.TRENDING_WORDS_SQL),
    ("login_incidents", attacks.login_incidents, attacks_sql.LOGIN_INCIDENTS_SQL),
    ("lockout_policy_replay", attacks.lockout_policy_replay, attacks_sql.LOCKOUT_POLICY_REPLAY_SQL),
    ("text_search_index_job", search.text_search_index_job, search_sql.TEXT_SEARCH_INDEX_SQL),
]

# The small scale factor and the copy of the tables with nulls, repeated rows
# and repeated keys.
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables folder {path}")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck_views(folder)


@pytest.mark.parametrize("name,query,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_query_matches_reference_sql(spark, folder, con, name, query, sql):
    got = query(spark, folder).toPandas()
    want = con.sql(sql).to_arrow_table().to_pandas()
    assert_same_rows(got, want)


def test_newest_windows_first(spark, tiny_dir):
    for query in (words.windowed_word_count, store.windowed_counts_report):
        windows = [r.time_window for r in query(spark, tiny_dir).select("time_window").collect()]
        assert windows and windows == sorted(windows, reverse=True)


def test_routed_updates_use_both_routes(spark, small_dir):
    routes = {r.route for r in logins.event_failed_login_updates(spark, small_dir)
              .select("route").distinct().collect()}
    assert routes == {"alert", "email"}
    fl = logins.failed_login_updates(spark, small_dir)
    assert {r.route for r in fl.select("route").distinct().collect()} == {"alert", "email"}


def test_routes_are_disjoint_and_cover_every_update(spark, small_dir):
    ups = logins.failed_login_updates(spark, small_dir)
    alerts = logins.alert_messages(spark, small_dir)
    emails = logins.email_messages(spark, small_dir)
    assert alerts.count() + emails.count() == ups.count()
    assert alerts.join(emails, ["key", "time_window", "count"]).count() == 0


def test_counts_sum_to_tokens(spark, small_dir):
    from streamtally.plans.common import text_tokens
    total = words.windowed_word_count(spark, small_dir).agg(F.sum("count")).first()[0]
    assert total == text_tokens(spark, small_dir).count() > 0


def test_null_texts_blank_lines_and_repeated_ids_in_documents(spark, scratch):
    rows = [(1, "A b\n\n \nb"), (1, "a"), (7, None), (8, ""), (None, "lost"), (9, "--b\nb b")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {(r.time_window, r.word): r["count"] for r in words.document_word_count(spark, scratch).collect()}
    start = words.DOCUMENT_EPOCH_US // 1000
    assert got == {(start, "a"): 2, (start, "b"): 3, (start, ""): 1, (start + 10_000, "b"): 2, (None, "lost"): 1}
