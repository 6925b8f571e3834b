"""Sinks: replayed update batches change nothing, delivery sends each
notification once across runs, and published topics keep file order."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from streamtally import feeder
from streamtally.plans.feeds import feed_text_files, topic_feed_job
from streamtally.plans.feeds_sql import TOPIC_FEED_MESSAGES_SQL
from streamtally.plans.logins import parse_log_lines
from streamtally.plans.store import merge_count_updates, upsert_window_counts
from streamtally.sinks import versions
from streamtally.sinks.archive import append_to_archive, read_archive
from streamtally.sinks.results import append_updates, counts_table, current_counts, fold_updates
from streamtally.sinks.versions import VersionedTable
from streamtally.sinks.topics import kafka_rows
from streamtally.sources.topics import TOPIC_SCHEMA, with_source_time
from support import assert_same_rows, duck_views


def test_quarantined_log_lines_keep_their_bytes(spark, scratch):
    # Made-up values; the first two are no log lines, one of them not even text.
    values = [b"\xff broken", b"cut off", b"user_id: a | timestamp: 2026-03-04 12:53:11 +0100 | ip_address: 1.2.3.4"
              b" | action: login failed | message: x"]
    rows = [(None, v, "t", 0, i, dt.datetime(2026, 3, 4)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{scratch}/loglines.parquet")
    parse_log_lines(spark, scratch, f"{scratch}/quarantine")
    kept = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {bytes(r.raw_value) for r in kept} == set(values[:2])


def test_replayed_update_batches_apply_once(spark):
    stored = spark.createDataFrame([(0, "a", 3), (0, None, 1), (10, "b", 2)],
                                   "time_window long, word string, count long")
    batch = [(5, 0, 0, "a", 4), (5, 1, 10, "c", 1)]
    once = spark.createDataFrame(batch, "batch_id long, seq long, time_window long, word string, count long")
    twice = spark.createDataFrame(batch + batch, once.schema)
    a = Counter(tuple(r) for r in merge_count_updates(stored, once).collect())
    b = Counter(tuple(r) for r in merge_count_updates(stored, twice).collect())
    assert a == b == Counter({(0, "a", 4): 1, (0, None, 1): 1, (10, "b", 2): 1, (10, "c", 1): 1})


def test_feed_keeps_file_lines_together_and_in_order(spark, scratch):
    files = spark.createDataFrame(
        [("a.txt", "one\n\n two \r\nthree"), ("b.txt", "﻿x\n   \n\t\ny\n"), ("c.txt", "")],
        "path string, content string")
    topic = os.path.join(scratch, "topic")
    assert feed_text_files(files, topic) == 5
    rows = spark.read.parquet(topic).select(
        "path", "partition", "offset", "line_no", F.col("value").cast("string").alias("v")).collect()
    by_path = {}
    for r in sorted(rows, key=lambda r: r.offset):
        by_path.setdefault(r.path, []).append((r.partition, r.v))
    assert [v for _, v in by_path["a.txt"]] == ["one", "two", "three"]
    assert [v for _, v in by_path["b.txt"]] == ["﻿x", "y"]
    assert all(len({p for p, _ in lines}) == 1 for lines in by_path.values())


def test_text_files_from_disk_feed_the_topic(spark, scratch):
    from streamtally.sources.files import read_text_files, stream_text_lines
    from streamtally.plans.jobs import run_once

    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", newline="") as fh:
        fh.write("first line\r\n\r\n  second \r\nlast")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("only\n\t\n")
    files = read_text_files(spark, folder)
    assert files.count() == 2
    assert feed_text_files(files, os.path.join(scratch, "topic")) == 4
    lines = stream_text_lines(spark, folder)
    q = (lines.writeStream.format("parquet").option("path", os.path.join(scratch, "lines"))
         .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start())
    run_once(q)
    assert spark.read.parquet(os.path.join(scratch, "lines")).count() == 6


def test_archiving_again_changes_nothing(spark, scratch):
    records = spark.createDataFrame(
        [(None, b"a", "t", 0, 0), (b"", b"\xff", "t", 0, 1), (b"", b"\xff", "t", 0, 1), (None, None, "u", 0, 0)],
        "key binary, value binary, topic string, partition int, offset long")
    at = lambda day: F.timestamp_seconds(F.col("offset") * 86400 + day * 86400)
    archive = os.path.join(scratch, "archive")
    for _ in range(2):
        append_to_archive(records.withColumn("timestamp", at(0)), archive)
    got = {(r.topic, r.day.day, r.offset, r.key, r.value) for r in read_archive(spark, archive).collect()}
    assert read_archive(spark, archive).count() == 3
    assert got == {("t", 1, 0, None, b"a"), ("t", 2, 1, b"", b"\xff"), ("u", 1, 0, None, None)}


def test_archiving_opens_only_the_folders_it_may_find_records_in(spark, scratch):
    # Made-up files that no reader could open, in another topic and on another day.
    for folder in ("topic=u/day=1970-01-01", "topic=t/day=1970-01-02"):
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/part-0.parquet", "w") as file:
            file.write("not a table")
    records = spark.createDataFrame([(None, b"a", "t", 0, 0, dt.datetime(1970, 1, 1, 12))], TOPIC_SCHEMA)
    for _ in range(2):
        append_to_archive(records, scratch)
    assert read_archive(spark, scratch).where("topic = 't' and day = '1970-01-01'").count() == 1


def test_archiving_again_with_odd_records(spark, scratch):
    records = spark.createDataFrame([(None, None, "t", 0, 1), (None, b"", None, 0, 2)],
                                    "key binary, value binary, topic string, partition int, offset long")
    archive = f"{scratch}/archive"
    # Seconds sent as milliseconds lie far beyond the year 9999.
    far = records.withColumn("timestamp", F.timestamp_seconds(F.lit(1_500_000_000_000)))
    append_to_archive(far.where("offset > 2"), archive)
    for _ in range(2):
        append_to_archive(far, archive)
    # A record without a topic is never found again.
    assert sorted(r.offset for r in read_archive(spark, archive).select("offset").collect()) == [1, 2, 2]


COUNTS = "id long, time_window long, word string, count long"


def test_versions_stay_readable_and_fold_into_snapshots(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "MOST_CHANGES", 2)
    rows = lambda *values: spark.createDataFrame(values, COUNTS)
    table = VersionedTable(spark, f"{scratch}/table", ["time_window", "word"])
    assert table.versions() == []
    table.replace(rows((1, 0, "a", 1), (2, 0, None, 7), (3, 0, None, 7)))
    for count in range(2, 6):
        assert table.change(rows((1, 0, "a", count), (8 + count, count, "b", count))) == count - 1
    unchanged = {(2, 0, None, 7), (3, 0, None, 7)}
    for version in range(5):
        want = {(1, 0, "a", version + 1), *((8 + c, c, "b", c) for c in range(2, version + 2)), *unchanged}
        assert {tuple(r) for r in table.read(version).collect()} == want
    assert {tuple(r) for r in table.read().collect()} == want
    # The first snapshot, and one in place of a third change to merge.
    assert [v.version for v in table.versions() if v.snapshot] == [0, 3]
    assert {r.version for r in table.changes().collect()} == {1, 2, 3, 4}


def test_a_version_appears_when_it_is_complete(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table", ["time_window", "word"])
    table.replace(spark.createDataFrame([(1, 0, "a", 1)], COUNTS))
    # Its files are written, but the run stopped before it entered the log.
    table._write(spark.createDataFrame([(1, 0, "a", 9)], COUNTS))
    assert [r["count"] for r in table.read().collect()] == [1]
    assert table.replace(spark.createDataFrame([(1, 0, "a", 2)], COUNTS)) == 1


def test_logged_batches_are_folded_into_the_table_once(spark, scratch):
    spark.createDataFrame([(1, 0, "a", 1), (2, 0, None, 5)], COUNTS).write.parquet(f"{scratch}/stored")
    table, log = counts_table(spark, f"{scratch}/table", f"{scratch}/stored"), f"{scratch}/log"
    batch = lambda *values: spark.createDataFrame(values, "time_window long, word string, count long")
    counts = lambda found: {(r.time_window, r.word): r["count"] for r in found.collect()}
    fold_updates(table, log)
    append_updates(batch((0, "a", 2)), 0, log)
    append_updates(batch((0, "a", 3), (10, "b", 1)), 1, log)
    want = {(0, "a"): 3, (0, None): 5, (10, "b"): 1}
    assert counts(current_counts(table, log)) == want
    # The job may still be writing its newest batch.
    fold_updates(table, log)
    assert counts(table.read()) == {(0, "a"): 2, (0, None): 5} and counts(current_counts(table, log)) == want
    fold_updates(table, log, stopped=True)
    fold_updates(table, log, stopped=True)
    assert counts(table.read()) == want and len(table.versions()) == 3
    # A job that lost its checkpoint numbers its batches anew, in a log of its own.
    append_updates(batch((0, "a", 4)), 0, f"{scratch}/log-2")
    fold_updates(table, f"{scratch}/log-2", stopped=True)
    assert counts(table.read())[0, "a"] == 4


def test_a_later_upsert_continues_from_the_newest_version(spark, scratch):
    update = "batch_id long, seq long, time_window long, word string, count long, emitted_at timestamp"
    spark.createDataFrame([(1, 0, "a", 1), (2, 0, None, 5)], COUNTS).write.parquet(f"{scratch}/windowed_counts.parquet")
    for i, rows in enumerate([[(1, 0, 0, "b", 2, None)], [(2, 0, 10, "c", 3, None)]]):
        tables = f"{scratch}/feed-{i}"
        spark.createDataFrame(rows, update).write.parquet(f"{tables}/count_updates.parquet")
        spark.read.parquet(f"{scratch}/windowed_counts.parquet").write.parquet(f"{tables}/windowed_counts.parquet")
        got = upsert_window_counts(spark, tables, f"{scratch}/table")
    assert {(r.word, r["count"]) for r in got.collect()} == {("a", 1), ("b", 2), ("c", 3)}
    assert upsert_window_counts(spark, tables).where("word = 'b'").isEmpty()
    assert upsert_window_counts(spark, tables).count() == 2


def test_feeding_topics_again_adds_and_changes_nothing(spark, tiny_dir, scratch):
    want = duck_views(tiny_dir).sql(TOPIC_FEED_MESSAGES_SQL).to_arrow_table().to_pandas()
    first = topic_feed_job(spark, tiny_dir, scratch)
    assert_same_rows(first.select("topic", "value").toPandas(), want)
    before = {tuple(r) for r in first.collect()}
    after = [tuple(r) for r in topic_feed_job(spark, tiny_dir, scratch).collect()]
    assert before < set(after) and len(after) == 2 * len(want) == len({r[:3] for r in after})
    held = {}
    for table in ("textlines", "loglines"):
        for r in spark.read.parquet(f"{tiny_dir}/{table}.parquet").groupBy("topic", "partition").agg(F.max("offset").alias("end")).collect():
            held[r.topic, r.partition] = r.end
    assert all(offset > held.get((topic, partition), -1) for topic, partition, offset, _ in after)


def test_feeder_command(spark, scratch, capsys):
    with open(f"{scratch}/a.txt", "w") as file:
        file.write("one\n\n two\n")
    for _ in range(2):
        feeder.main(["lines", f"{scratch}/a.txt", "--topic-dir", f"{scratch}/topic", "--topic-prefix", "test."])
    assert capsys.readouterr().out == "2 messages published to test.textlines\n" * 2
    records = spark.read.parquet(f"{scratch}/topic").select("topic", "partition", "offset", F.col("value").cast("string")).collect()
    assert sorted(r.value for r in records) == ["one", "one", "two", "two"] and {r.topic for r in records} == {"test.textlines"}
    assert len({(r.partition, r.offset) for r in records}) == 4


def test_source_time_travels_through_kafka(spark):
    at = dt.datetime(2026, 3, 4, 12, 0, 0, 123456)
    sent = kafka_rows(spark.createDataFrame([("word", at), ("other", None)], "word string, ts timestamp"), F.col("word"),
                      timestamp=F.col("ts"))
    # What the broker adds to a record.
    received = sent.select("*", F.lit("words").alias("topic"), F.lit(0).alias("partition"), F.lit(7).cast("long").alias("offset"),
                           F.lit(dt.datetime(2030, 1, 1)).alias("timestamp"))
    got = {bytes(r.value): r.timestamp for r in with_source_time(received).collect()}
    assert got == {b"word": at, b"other": dt.datetime(2030, 1, 1)}
