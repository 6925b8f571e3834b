"""The DataFrame operators against brute-force Python versions on small
hand-made inputs that include nulls, repeated rows and hot keys."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import union_find
from streamtally.operators.components import linked_groups
from streamtally.operators.counting import expand_updates, route, running_totals, window_count
from streamtally.operators.prefix import blocked_running, with_stream_time
from streamtally.operators.records import distinct_records
from streamtally.operators.offsets import starting_offsets_json
from streamtally.operators.sessions import gap_sessions
from streamtally.plans.store import recovered_counts
from streamtally.operators.upsert import last_updates, upsert, upsert_counts

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_window_count_epoch_aligned(spark):
    rows = [("a", T0 + dt.timedelta(seconds=s)) for s in (0, 9.999, 10, 25)] + [("b", T0)]
    df = spark.createDataFrame(rows, "word string, timestamp timestamp")
    got = {(r.time_window, r.word): r["count"] for r in window_count(df, ["word"]).collect()}
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert got == {(base, "a"): 2, (base + 10_000, "a"): 1, (base + 20_000, "a"): 1, (base, "b"): 1}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(1, 40),
                          st.integers(0, 5)), min_size=1, max_size=6,
                unique_by=lambda t: t[0]))
def test_expand_updates_emits_every_count(spark, groups):
    df = spark.createDataFrame(groups, "k string, n long, p long")
    got = Counter((r.k, r["count"]) for r in
                  expand_updates(df, ["k"], total="n", before="p", chunk=7).collect())
    want = Counter((k, c) for k, n, p in groups for c in range(p + 1, p + n + 1))
    assert got == want


def test_route_first_match(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (5,)], "count long")
    got = [r[0] for r in df.select(route("count")).collect()]
    assert got == [None, "email", "alert", "alert"]


def test_running_totals(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 2, 3), ("b", 1, 1), ("a", 3, 1)],
                               "k string, step int, m long")
    got = {(r.k, r.step): r["count"] for r in running_totals(df, ["k"], "step").collect()}
    assert got == {("a", 1): 2, ("a", 2): 5, ("a", 3): 6, ("b", 1): 1}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 1]), st.integers(0, 300), st.integers(-50, 50)),
                min_size=1, max_size=80, unique_by=lambda t: (t[0], t[1])),
       st.sampled_from(["sum", "max", "min"]), st.booleans())
def test_blocked_running_matches_scan(spark, rows, how, inclusive):
    df = spark.createDataFrame(rows, "k int, pos long, v long")
    got = {(r.k, r.pos): r.out for r in blocked_running(
        df, ["k"], F.floor(F.col("pos") / 16), ["pos"], "v", "out", how, inclusive).collect()}
    agg = {"sum": sum, "max": max, "min": min}[how]
    want = {}
    by_key = defaultdict(list)
    for k, pos, v in rows:
        by_key[k].append((pos, v))
    for k, items in by_key.items():
        items.sort()
        for i, (pos, _) in enumerate(items):
            seen = [v for _, v in items[: i + 1 if inclusive else i]]
            want[(k, pos)] = agg(seen) if seen else None
    assert got == want


def test_stream_time_is_max_of_lower_offsets(spark):
    rnd = random.Random(7)
    rows = [("t", p, o, T0 + dt.timedelta(seconds=rnd.randint(0, 500)))
            for p in (0, 1) for o in range(0, 120, 3)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    got = {(r.partition, r.offset): r.stream_time
           for r in with_stream_time(df, offsets_per_block=8).collect()}
    for (_, p, o, _) in rows:
        earlier = [ts for (_, p2, o2, ts) in rows if p2 == p and o2 < o]
        assert got[(p, o)] == (max(earlier) if earlier else None)


@pytest.mark.parametrize("bucket_us", [3600 * 1_000_000, 70 * 1_000_000, 45 * 1_000_000, 1_000_000])
def test_gap_sessions_cross_bucket_boundaries(spark, bucket_us):
    # Gaps of exactly 60 s join a session (3640 -> 3700), 61 s split it (3700 -> 3761).
    secs = [0, 30, 95, 3590, 3640, 3700, 3761, 7300]
    rows = [("u", T0 + dt.timedelta(seconds=s)) for s in secs] + [("v", T0), ("v", T0)]
    df = spark.createDataFrame(rows, "user string, ts timestamp")
    got = sorted((r.user, r.session_start, r.events)
                 for r in gap_sessions(df, ["user"], "ts", 60 * 1_000_000,
                                       bucket_us=bucket_us).collect())
    want = [("u", T0, 2), ("u", T0 + dt.timedelta(seconds=95), 1),
            ("u", T0 + dt.timedelta(seconds=3590), 3), ("u", T0 + dt.timedelta(seconds=3761), 1),
            ("u", T0 + dt.timedelta(seconds=7300), 1),
            ("v", T0, 2)]
    assert got == sorted(want)


def test_partitions_without_a_commit_start_at_their_earliest_record(spark):
    positions = spark.createDataFrame([(1, 40)], "partition int, committed_offset long")
    assert json.loads(starting_offsets_json(positions, "t", 3)) == {"t": {"0": -2, "1": 40, "2": -2}}


def test_recovered_counts_add_what_was_lost(spark):
    stored = spark.createDataFrame([(1, 0, "a", 7), (2, 0, "b", 1), (3, 0, None, 9)],
                                   "id long, time_window long, word string, count long")
    updates = spark.createDataFrame([(0, "a", 9, 1, 0), (0, "a", 2, 2, 0), (0, "a", 5, 3, 0), (0, "b", 2, 1, 1)],
                                    "time_window long, word string, count long, batch_id long, seq long")
    assert [tuple(r) for r in recovered_counts(stored, updates).collect()] == [(0, "a", 5, 14, 1)]


def test_linked_groups_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"u{rnd.randint(0, 40):02d}", f"ip{rnd.randint(0, 30)}") for _ in range(60)]
    edges += [("chain0", "c0")] + [(f"chain{i}", f"c{i - 1}") for i in range(1, 12)] \
        + [(f"chain{i}", f"c{i}") for i in range(1, 12)]
    edges += [("lonely", None), (None, "ip1"), ("u01", "ip1"), ("u01", "ip1")]
    df = spark.createDataFrame(edges, "user string, ip string")
    got = {r.user: r.label for r in linked_groups(df, "user", "ip").collect()}
    assert got == union_find(edges)


def test_linked_groups_follow_a_long_chain(spark):
    edges = [(f"u{i:03d}", f"ip{j}") for i in range(300) for j in (i, i + 1)]
    df = spark.createDataFrame(edges, "user string, ip string")
    assert {r.label for r in linked_groups(df, "user", "ip").collect()} == {"u000"}


def test_groups_of_a_small_graph_come_in_few_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        groups = linked_groups(spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "user long, ip long"), "user", "ip")
        assert groups.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert {tuple(r) for r in groups.collect()} == {(1, 1), (2, 1), (3, 3)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_upsert_counts_keeps_ids(spark):
    stored = spark.createDataFrame([(4, 0, "a", 5), (7, 0, None, 3)],
                                   "id long, time_window long, word string, count long")
    changes = spark.createDataFrame([(0, "a", 6), (0, "b", 1)], "time_window long, word string, count long")
    got = {(r.word, r["count"]): r.id for r in upsert_counts(stored, changes).collect()}
    assert got[("a", 6)] == 4 and got[(None, 3)] == 7 and got[("b", 1)] > 7 and len(got) == 3


def test_distinct_records_keeps_one_copy(spark):
    rows = [("t", 0, 1, b"a"), ("t", 0, 1, b"a"), ("t", 0, 2, b"a"), ("t", 1, 1, None)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    assert distinct_records(df).count() == 3


def test_last_updates_and_upsert(spark):
    stored = spark.createDataFrame(
        [(0, "a", 5), (0, "b", 1), (0, None, 3), (0, None, 3), (10, "a", 2)],
        "time_window long, word string, count long")
    updates = spark.createDataFrame(
        [(1, 0, 0, "a", 6), (2, 0, 0, "a", 4), (2, 1, 10, "c", 1), (1, 1, 0, "b", 9)],
        "batch_id long, seq long, time_window long, word string, count long")
    merged = upsert(stored, last_updates(updates))
    got = Counter((r.time_window, r.word, r["count"]) for r in merged.collect())
    assert got == Counter({(0, "a", 4): 1, (0, "b", 9): 1, (0, None, 3): 2, (10, "a", 2): 1,
                           (10, "c", 1): 1})
    again = upsert(merged, last_updates(updates))
    assert Counter((r.time_window, r.word, r["count"]) for r in again.collect()) == got
