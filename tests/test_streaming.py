"""Streaming jobs on file-dump topics: batch and stream agree however the
input is cut into micro-batches, a restart continues from its checkpoint,
and the failed-login job emits one routed update per failure."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamtally.functions.text import tokens
from streamtally.operators.counting import window_count
from streamtally.plans.jobs import ONCE, run_once, word_count_job
from streamtally.sinks.outbox import read_outbox
from streamtally.sinks.results import read_update_log
from streamtally.sinks.topics import publish
from streamtally.sources.topics import stream_topic_dump
from streamtally.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()),
                    ("timestamp", pa.timestamp("us", tz="UTC"))])


def write_batch(folder: str, name: str, rows: list[tuple[int, int, str | None, float]],
                topic: str, order: int) -> None:
    """Write one arrival file of topic records (partition, offset, text, seconds after T0)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "key": [None] * len(rows),
        "value": [None if t is None else t.encode() for _, _, t, _ in rows],
        "topic": [topic] * len(rows),
        "partition": [p for p, _, _, _ in rows],
        "offset": [o for _, o, _, _ in rows],
        "timestamp": [T0 + dt.timedelta(seconds=s) for _, _, _, s in rows],
    }, schema=SCHEMA)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    stamp = time.time() - 1000 + order
    os.utime(path, (stamp, stamp))


LINES = [
    (0, 0, "The cat sat", 0.5), (0, 1, "the CAT ran", 3.0), (1, 0, "*** the end", 12.0),
    (1, 1, None, 12.5), (0, 2, "", 14.0), (0, 2, "", 14.0), (1, 2, "dog-cat", 21.0),
]


def batch_counts(spark, rows):
    df = spark.createDataFrame([(t, T0 + dt.timedelta(seconds=s)) for _, _, t, s in rows
                                if t is not None],
                               "text string, timestamp timestamp")
    toks = df.select("timestamp", F.explode(tokens("text")).alias("word"))
    return {(r.time_window, r.word): r["count"] for r in window_count(toks, ["word"]).collect()}


def latest(update_log):
    return {(r.time_window, r.word): r["count"] for r in
            update_log.groupBy("time_window", "word").agg(F.max_by("count", "batch_id").alias("count"))
            .collect()}


def test_stream_matches_batch_in_any_cut(spark, scratch):
    src = f"{scratch}/src"
    for i, cut in enumerate([LINES[:2], LINES[2:5], LINES[5:]]):
        write_batch(src, f"b{i}", cut, "textlines", i)
    q = jobs.start_text_word_count(stream_topic_dump(spark, src, max_files_per_trigger=1),
                                   f"{scratch}/updates", f"{scratch}/ck", trigger=ONCE)
    run_once(q)
    log = read_update_log(spark, f"{scratch}/updates")
    assert log.select("batch_id").distinct().count() == 3
    unique = {(p, o): (p, o, t, s) for p, o, t, s in LINES}.values()
    assert latest(log) == batch_counts(spark, list(unique))
    # Counts only grow from one micro-batch to the next.
    rows = sorted(log.collect(), key=lambda r: r.batch_id)
    seen = {}
    for r in rows:
        k = (r.time_window, r.word)
        assert r["count"] > seen.get(k, 0)
        seen[k] = r["count"]


def test_restart_continues_from_checkpoint(spark, scratch):
    src, ck = f"{scratch}/src", f"{scratch}/ck"
    write_batch(src, "b0", LINES[:3], "textlines", 0)
    run_once(jobs.start_text_word_count(stream_topic_dump(spark, src), f"{scratch}/u1", ck,
                                        trigger=ONCE))
    write_batch(src, "b1", LINES[3:], "textlines", 1)
    run_once(jobs.start_text_word_count(stream_topic_dump(spark, src), f"{scratch}/u2", ck,
                                        trigger=ONCE))
    first = latest(read_update_log(spark, f"{scratch}/u1"))
    second = latest(read_update_log(spark, f"{scratch}/u2"))
    unique = list({(p, o): (p, o, t, s) for p, o, t, s in LINES}.values())
    assert {**first, **second} == batch_counts(spark, unique)
    # The restarted run reports only what changed after the stop, and the
    # empty token of window 10 s continues from the count before the stop.
    base = int(T0.timestamp() * 1000)
    assert second == {(base + 10_000, ""): 2, (base + 20_000, "dog"): 1,
                      (base + 20_000, "cat"): 1}


FAILURES = "user_id: {u} | timestamp: 2026-03-02 08:00:00 +0000 | ip_address: 1.2.3.4 " \
           "| action: login failed | message: a b c"


def test_failed_logins_emit_one_update_per_failure(spark, scratch):
    src = f"{scratch}/src"
    ann, bob = FAILURES.format(u="ann"), FAILURES.format(u="bob")
    write_batch(src, "b0", [(0, 0, ann, 1.0), (0, 1, ann, 2.0), (0, 2, bob, 3.0)], "loglines", 0)
    write_batch(src, "b1", [(0, 3, ann, 4.0), (0, 3, ann, 4.0), (0, 4, "login ok", 5.0)],
                "loglines", 1)
    q = jobs.start_failed_logins(stream_topic_dump(spark, src, max_files_per_trigger=1),
                                 f"{scratch}/out", f"{scratch}/ck", trigger=ONCE)
    run_once(q)
    ups = Counter((r.key, r["count"], r.route) for r in
                  read_outbox(spark, f"{scratch}/out", "updates").collect())
    assert ups == Counter({("user_id: ann ", 1, "email"): 1, ("user_id: ann ", 2, "alert"): 1,
                           ("user_id: ann ", 3, "alert"): 1, ("user_id: bob ", 1, "email"): 1})
    alerts = read_outbox(spark, f"{scratch}/out", "alerts").collect()
    emails = read_outbox(spark, f"{scratch}/out", "emails").collect()
    assert sorted(r["count"] for r in alerts) == [2, 3]
    assert {r.key for r in emails} == {"user_id: ann ", "user_id: bob "}
    assert all("user_id: ann " in r.message for r in alerts)


def test_processing_time_keeps_totals_per_word(spark, scratch):
    src = f"{scratch}/src"
    write_batch(src, "b0", LINES, "textlines", 0)
    q = jobs.start_text_word_count(stream_topic_dump(spark, src), f"{scratch}/updates",
                                   f"{scratch}/ck", trigger=ONCE, processing_time=True)
    run_once(q)
    totals = Counter()
    for (_, word), n in latest(read_update_log(spark, f"{scratch}/updates")).items():
        totals[word] += n
    unique = list({(p, o): (p, o, t, s) for p, o, t, s in LINES}.values())
    want = Counter()
    for (_, word), n in batch_counts(spark, unique).items():
        want[word] += n
    assert totals == want


def test_watermark_drops_late_records_and_keeps_dedupe(spark, scratch):
    src = f"{scratch}/src"
    write_batch(src, "b0", [(0, 0, "early bird", 1.0)], "textlines", 0)
    write_batch(src, "b1", [(0, 1, "much later", 5000.0)], "textlines", 1)
    write_batch(src, "b2", [(0, 2, "still later", 5001.0)], "textlines", 2)
    # Late rows are judged by the watermark of the previous micro-batch, so
    # the late record comes two batches after the jump, with a copy of an
    # earlier record that the de-duplication still remembers.
    write_batch(src, "b3", [(0, 3, "late bird", 2.0), (0, 1, "much later", 5000.0)],
                "textlines", 3)
    q = jobs.start_text_word_count(stream_topic_dump(spark, src, max_files_per_trigger=1),
                                   f"{scratch}/updates", f"{scratch}/ck", trigger=ONCE,
                                   late_after="60 seconds")
    run_once(q)
    got = latest(read_update_log(spark, f"{scratch}/updates"))
    base = int(T0.timestamp() * 1000)
    assert got == {(base, "early"): 1, (base, "bird"): 1, (base + 5_000_000, "much"): 1,
                   (base + 5_000_000, "still"): 1, (base + 5_000_000, "later"): 2}


def test_failed_logins_in_processing_time_keep_totals(spark, scratch):
    src = f"{scratch}/src"
    ann = FAILURES.format(u="ann")
    write_batch(src, "b0", [(0, 0, ann, 1.0), (0, 1, ann, 20_000.0), (0, 2, ann, 90_000.0)],
                "loglines", 0)
    q = jobs.start_failed_logins(stream_topic_dump(spark, src), f"{scratch}/out",
                                 f"{scratch}/ck", trigger=ONCE, processing_time=True)
    run_once(q)
    ups = read_outbox(spark, f"{scratch}/out", "updates").collect()
    # One micro-batch shares one clock reading, so the three failures, hours
    # apart by their own timestamps, fall in one window: counts 1, 2, 3.
    assert sorted(r["count"] for r in ups) == [1, 2, 3]
    assert len({r.time_window for r in ups}) == 1


@pytest.mark.parametrize("dedupe", [True, False])
def test_failed_login_windows_expire_under_a_watermark(spark, scratch, dedupe):
    src = f"{scratch}/src"
    ann, bob = FAILURES.format(u="ann"), FAILURES.format(u="bob")
    write_batch(src, "b0", [(0, 0, ann, 1.0), (0, 1, ann, 2.0)], "loglines", 0)
    write_batch(src, "b1", [(0, 2, bob, 5000.0)], "loglines", 1)
    write_batch(src, "b2", [(0, 3, bob, 5001.0)], "loglines", 2)
    # A failure for ann's window long after the watermark passed it.
    write_batch(src, "b3", [(0, 4, ann, 3.0), (0, 5, bob, 5002.0)], "loglines", 3)
    q = jobs.start_failed_logins(stream_topic_dump(spark, src, max_files_per_trigger=1),
                                 f"{scratch}/out", f"{scratch}/ck", trigger=ONCE,
                                 late_after="60 seconds", dedupe=dedupe)
    run_once(q)
    ups = Counter((r.key, r["count"]) for r in
                  read_outbox(spark, f"{scratch}/out", "updates").collect())
    assert ups == Counter({("user_id: ann ", 1): 1, ("user_id: ann ", 2): 1,
                           ("user_id: bob ", 1): 1, ("user_id: bob ", 2): 1,
                           ("user_id: bob ", 3): 1})
    # The counter's state dropped ann's window once the watermark passed it,
    # leaving bob's window as its only total.
    counter = [op for p in q.recentProgress for op in p["stateOperators"]
               if op["operatorName"] == "applyInPandasWithState"]
    assert sum(op["numRowsRemoved"] for op in counter) == 1
    assert counter[-1]["numRowsTotal"] == 1


def test_command_line_runner_drains_a_dump_folder(spark, scratch):
    from streamtally.streaming.__main__ import main

    src = f"{scratch}/src"
    ann = FAILURES.format(u="ann")
    write_batch(src, "b0", [(0, 0, ann, 1.0), (0, 1, ann, 2.0), (0, 2, "login ok", 3.0)],
                "loglines", 0)
    main(["failed-logins", "--source-dir", src, "--out-dir", f"{scratch}/out",
          "--checkpoint", f"{scratch}/ck", "--once"])
    ups = sorted((r.key, r["count"], r.route) for r in
                 read_outbox(spark, f"{scratch}/out", "updates").collect())
    assert ups == [("user_id: ann ", 1, "email"), ("user_id: ann ", 2, "alert")]
    write_batch(src, "b1", [(0, 3, ann, 4.0)], "loglines", 1)
    main(["failed-logins", "--source-dir", src, "--out-dir", f"{scratch}/out",
          "--checkpoint", f"{scratch}/ck", "--once"])
    counts = sorted(r["count"] for r in read_outbox(spark, f"{scratch}/out", "alerts").collect())
    assert counts == [2, 3]


def test_jobs_read_tables_stored_as_folders(spark, tiny_dir, scratch):
    for name in ("words", "windowed_counts"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    columns = ["time_window", "word", "count"]
    got = word_count_job(spark, scratch).select(columns)
    want = word_count_job(spark, tiny_dir).select(columns)
    assert got.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_logs_of_a_job_that_found_nothing_are_empty(spark, scratch):
    assert read_update_log(spark, f"{scratch}/updates").isEmpty()
    assert read_outbox(spark, f"{scratch}/out", "updates").isEmpty()


def test_second_publish_continues_the_offsets(spark, scratch):
    lines = spark.createDataFrame([("a",), ("b",)], "line string")
    for _ in range(2):
        publish(lines, f"{scratch}/topic", "lines", F.col("line"))
    records = spark.read.parquet(f"{scratch}/topic")
    assert records.select("partition", "offset").distinct().count() == 4


def test_tokenizer_takes_offsets_of_any_size(spark, scratch):
    first = 1 << 62
    write_batch(f"{scratch}/src", "b0", [(0, first, "the end the", 1.0), (0, first + 1, "the", 1.0)], "textlines", 0)
    run_once(jobs.start_tokenizer(stream_topic_dump(spark, f"{scratch}/src"), f"{scratch}/words", f"{scratch}/ck",
                                  trigger=ONCE))
    words = spark.read.parquet(f"{scratch}/words").select("offset", "position", F.col("value").cast("string"))
    assert sorted(map(tuple, words.collect())) == [(first, 0, "the"), (first, 1, "end"), (first, 2, "the"), (first + 1, 0, "the")]
    # The counter tells the words of a line apart, though they share its offset.
    run_once(jobs.start_word_count(stream_topic_dump(spark, f"{scratch}/words"), f"{scratch}/updates", f"{scratch}/ck2",
                                   trigger=ONCE))
    assert {word: n for (_, word), n in latest(read_update_log(spark, f"{scratch}/updates")).items()} == {"the": 3, "end": 1}


def test_new_counter_continues_from_stored_totals(spark, scratch):
    base = int(T0.timestamp() * 1000)
    spark.createDataFrame([(base, "a", 40), (base, "b", 7)], "time_window long, word string, count long").write.parquet(f"{scratch}/totals")
    count = lambda late: run_once(jobs.start_word_count(
        stream_topic_dump(spark, f"{scratch}/src"), f"{scratch}/updates", f"{scratch}/ck", trigger=ONCE,
        totals_dir=f"{scratch}/totals", late_after=late))
    write_batch(f"{scratch}/src", "b0", [(0, 0, "a", 1.0), (0, 1, "c", 1.0)], "words", 0)
    count("1 day")
    assert latest(read_update_log(spark, f"{scratch}/updates")) == {(base, "a"): 41, (base, "b"): 7, (base, "c"): 1}
    # A restart reads neither the totals nor the first records again.
    write_batch(f"{scratch}/src", "b1", [(0, 2, "a", 2.0)], "words", 1)
    count("1 day")
    assert latest(read_update_log(spark, f"{scratch}/updates")) == {(base, "a"): 42, (base, "b"): 7, (base, "c"): 1}


def test_a_task_passes_on_one_tally_for_a_key(monkeypatch):
    # Made-up failures of two accounts, one of them under attack.
    rows = lambda keys: pa.RecordBatch.from_pydict(
        {"key": keys, "time_window": [0] * len(keys), "timestamp": [T0 + dt.timedelta(seconds=i) for i in range(len(keys))],
         "n": [1] * len(keys)}, schema=jobs.TALLY)
    batches = [rows(["hot"] * 1000), rows(["hot"] * 500 + ["calm"])]
    found = [r for batch in jobs._tallied(iter(batches)) for r in batch.to_pylist()]
    assert {r["key"]: (r["n"], r["timestamp"]) for r in found} == {
        "hot": (1500, T0 + dt.timedelta(seconds=999)), "calm": (1, T0 + dt.timedelta(seconds=500))} and len(found) == 2
    monkeypatch.setattr(jobs, "HELD_TALLIES", 1)
    assert sum(r["n"] for batch in jobs._tallied(iter(batches)) for r in batch.to_pylist()) == 1501
    assert not sum(batch.num_rows for batch in jobs._tallied(iter([])))


def test_arriving_files_are_published_once_in_order(spark, scratch):
    from streamtally.streaming.__main__ import main

    inbox, lines = f"{scratch}/inbox", f"{scratch}/lines"
    os.makedirs(inbox)
    want = {}
    for name, text in (("a.txt", "one\r\n\n  two \nthree"), ("b.txt", "one")):
        with open(f"{inbox}/{name}", "w", newline="") as file:
            file.write(text)
        want[name] = text.split()
        # The second run is a restart that finds one new file.
        main(["text-feed", "--source-dir", inbox, "--topic-dir", lines, "--checkpoint", f"{scratch}/ck", "--once"])
        rows = spark.read.parquet(lines).orderBy("partition", "offset", "position").collect()
        got = {}
        for r in rows:
            got.setdefault(os.path.basename(r.path), []).append(bytes(r.value).decode())
        assert got == want
    main(["tokenizer", "--source-dir", lines, "--words-dir", f"{scratch}/words", "--checkpoint", f"{scratch}/ck2", "--once"])
    words = spark.read.parquet(f"{scratch}/words")
    assert words.count() == words.select("partition", "offset", "position").distinct().count() == 4


def test_closed_windows_leave_the_state(spark, scratch):
    src = f"{scratch}/src"
    for i, at in enumerate([1.0, 5000.0, 10_000.0]):
        write_batch(src, f"b{i}", [(0, i, "word", at)], "words", i)
    q = jobs.start_word_count(stream_topic_dump(spark, src, max_files_per_trigger=1), f"{scratch}/updates", f"{scratch}/ck",
                              trigger=ONCE, late_after="60 seconds", dedupe=False)
    run_once(q)
    # Every window was counted, and only the last one is still open.
    assert len(latest(read_update_log(spark, f"{scratch}/updates"))) == 3
    (counts,) = q.lastProgress["stateOperators"]
    assert counts["numRowsTotal"] == 1


def test_running_failure_counts_call_no_function_per_key(spark, scratch):
    src = f"{scratch}/src"
    # Made-up failures: ann's go on in the second micro-batch and after a restart.
    ann, bob = FAILURES.format(u="ann"), FAILURES.format(u="bob")
    write_batch(src, "b0", [(0, 0, ann, 1.0), (0, 1, ann, 2.0), (0, 2, bob, 3.0)], "loglines", 0)
    write_batch(src, "b1", [(0, 3, ann, 4.0), (0, 4, ann, 5.0), (0, 5, ann, 15.0)], "loglines", 1)
    for late in ([], [(0, 6, ann, 6.0), (0, 7, bob, 7.0)]):
        if late:
            write_batch(src, "b2", late, "loglines", 2)
        q = jobs.start_failed_logins(stream_topic_dump(spark, src, max_files_per_trigger=1),
                                     f"{scratch}/out", f"{scratch}/ck", trigger=ONCE)
        run_once(q)
        assert {op["operatorName"] for p in q.recentProgress for op in p["stateOperators"]} == {"dedupe", "stateStoreSave"}
    base = int(T0.timestamp() * 1000)
    ups = Counter((r.key, r.time_window - base, r["count"], r.batch_id) for r in
                  spark.read.parquet(f"{scratch}/out/updates").collect())
    assert ups == Counter([("user_id: ann ", 0, 1, 0), ("user_id: ann ", 0, 2, 0), ("user_id: bob ", 0, 1, 0),
                           ("user_id: ann ", 0, 3, 1), ("user_id: ann ", 0, 4, 1), ("user_id: ann ", 10_000, 1, 1),
                           ("user_id: ann ", 0, 5, 2), ("user_id: bob ", 0, 2, 2)])


def test_only_failures_are_remembered_to_drop_copies(spark, scratch):
    src, ann = f"{scratch}/src", FAILURES.format(u="ann")
    write_batch(src, "b0", [(0, 0, ann, 1.0), (0, 0, ann, 1.0), (0, 1, "login ok", 2.0), (0, 2, "login ok", 3.0)], "loglines", 0)
    q = jobs.start_failed_logins(stream_topic_dump(spark, src), f"{scratch}/out", f"{scratch}/ck", trigger=ONCE)
    run_once(q)
    (seen,) = [op for op in q.lastProgress["stateOperators"] if op["operatorName"] == "dedupe"]
    assert seen["numRowsTotal"] == 1
    assert [r["count"] for r in read_outbox(spark, f"{scratch}/out", "updates").collect()] == [1]
