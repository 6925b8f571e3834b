"""Physical-plan checks: scans read only the columns they need, filters reach
the scan, counts aggregate partially before their shuffle, and no batch
query evaluates Python per row."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from streamtally.plans import logins, store, topics, words
from streamtally.plans.common import failed_logins
from streamtally.sinks.versions import VersionedTable


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@contextlib.contextmanager
def many_splits(spark):
    """Plan as for a large table: small splits give more input partitions than cores."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_word_count_prunes_columns_and_aggregates_partially(spark, small_dir):
    with many_splits(spark):
        plan = plan_of(words.windowed_word_count(spark, small_dir))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert "key:binary" not in plan
    assert "partial_count(1)" in plan
    assert "PushedFilters: [IsNotNull(value)]" in plan
    assert "RoundRobinPartitioning" not in plan


def test_failed_logins_shuffle_carries_no_text(spark, small_dir):
    with many_splits(spark):
        plan = plan_of(failed_logins(spark, small_dir, ["user_id", "ip_address"]))
    # Parsing and the filter run before the shuffle that removes copies; the
    # aggregate groups by position, record time and the two chosen fields.
    keys = [line for line in plan.splitlines() if line.startswith("Keys [")]
    assert keys and all(line.startswith("Keys [6]: ") for line in keys)
    names = {name.split("#")[0] for name in keys[0][len("Keys [6]: ["):-1].split(", ")}
    assert names == {"topic", "partition", "offset", "timestamp", "user_id", "ip_address"}
    first_exchange = plan.index("Exchange (")
    assert "regexp_replace" in plan[plan.index("(1) Scan"):plan.index("Exchange\nInput")]
    assert first_exchange > 0


@pytest.mark.parametrize("query", [
    words.windowed_word_count, words.total_word_frequency, words.late_word_count,
    logins.daily_failures_per_user, logins.success_after_failures, logins.longest_failure_streak,
    logins.failure_sessions, logins.coalesced_failure_updates, topics.late_record_report,
    store.reconcile_stored_counts, store.top_words_per_window,
])
def test_no_python_in_batch_plans(spark, tiny_dir, query):
    plan = plan_of(query(spark, tiny_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("query", [logins.failure_sessions, logins.success_after_failures, words.vocabulary_growth])
def test_topics_are_read_once(spark, small_dir, query):
    with many_splits(spark):
        plan = plan_of(query(spark, small_dir))
    assert plan.split("\n\n")[0].count("Scan parquet") == 1


def test_word_frequency_shuffles_words_only_once(spark, small_dir):
    with many_splits(spark):
        plan = plan_of(words.total_word_frequency(spark, small_dir))
    exchanges = [line for line in plan.split("\n\n")[0].splitlines() if "Exchange" in line]
    # Removing copies of lines, and the count.
    assert len(exchanges) == 2


def test_top_words_cut_before_shuffle(spark, tiny_dir):
    plan = plan_of(store.top_words_per_window(spark, tiny_dir))
    assert "WindowGroupLimit" in plan


def test_word_count_has_one_exchange_per_step(spark, small_dir):
    with many_splits(spark):
        plan = plan_of(words.windowed_word_count(spark, small_dir))
    tree = plan.split("\n\n")[0]
    exchanges = [line for line in tree.splitlines() if "Exchange" in line]
    # Removing copies, the count itself and the newest-first order: one each.
    assert len(exchanges) == 3
    assert "hashpartitioning(time_window" in plan and "rangepartitioning(time_window" in plan


def test_tasks_that_pair_words_follow_the_lines(spark, tiny_dir, monkeypatch):
    lines = spark.read.parquet(f"{tiny_dir}/textlines.parquet").count()
    monkeypatch.setattr(words, "PAIRED_LINES", 20)
    tree = plan_of(words.windowed_bigram_count(spark, tiny_dir))
    assert lines > 200 and f", {1 + lines // 20})" in tree


def test_documents_are_shuffled_once_as_lines(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(words, "COUNTED_BYTES", 1000)
    plan = plan_of(words.document_word_count(spark, tiny_dir))
    steps = plan.split("\n\n")[0]
    # The last step comes first: words are split and counted behind the only shuffle.
    assert steps.count("Exchange") == 1
    assert steps.rindex("HashAggregate") < steps.index("Generate") < steps.index("Exchange")
    size = os.path.getsize(f"{tiny_dir}/documents.parquet")
    assert size > 10_000 and f", {1 + size // 1000})" in plan


def test_a_single_change_is_read_without_grouping(spark, scratch):
    rows = lambda *values: spark.createDataFrame(values, "time_window long, word string, count long")
    table = VersionedTable(spark, f"{scratch}/table", ["time_window", "word"])
    table.replace(rows((0, "a", 1), (0, "a", 2), (0, None, 3), (0, "b", 4)))
    table.change(rows((0, "a", 5), (0, None, 6), (None, "c", 7)))
    assert "Aggregate" not in plan_of(table.read())
    # Rows with a null in their key are only kept, so the changed one stands beside the stored one.
    want = [(0, "a", 5), (0, "b", 4), (0, None, 3), (0, None, 6), (None, "c", 7)]
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(want, key=str)
    table.change(rows((0, "a", 8)))
    assert "Aggregate" in plan_of(table.read())
