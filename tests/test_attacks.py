"""Incidents and lockouts over small logs.  All users, addresses and logins
are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from support import union_find
from streamtally.functions.time import MINUTE_US, SECOND_US
from streamtally.plans.attacks import account_locks, name_incidents

START = datetime(2026, 3, 1, 11, 59, 30)


def incidents(spark, rows, gap_us=60 * SECOND_US):
    """Each offset's incident, from ``(seconds, user, address)`` rows."""
    failures = spark.createDataFrame(
        [(0, i, START + timedelta(seconds=s), user, address) for i, (s, user, address) in enumerate(rows)],
        "partition int, offset long, event_time timestamp, user_id string, ip_address string")
    found = name_incidents(failures, gap_us).collect()
    assert len(found) == len(rows)
    return {r.offset: r.incident_offset for r in found}


def test_incidents_link_through_users_and_addresses(spark):
    rows = [(60, "ann", "10.0.0.1"), (0, "bob", "10.0.0.1"), (120, "ann", "10.0.0.2"),
            (181, "ann", "10.0.0.3"), (0, "eve", "10.0.0.9")]
    # The first by event time names the incident; 61 seconds part the fourth.
    assert incidents(spark, rows) == {0: 1, 1: 1, 2: 1, 3: 3, 4: 4}


def test_empty_users_and_addresses_link_nothing(spark):
    rows = [(0, "", ""), (0, "", ""), (1, "", "10.0.0.1"), (2, "ann", "10.0.0.1"), (3, "ann", ""),
            (4, "bob", ""), (5, None, None), (5, None, "10.0.0.1")]
    assert incidents(spark, rows) == {0: 0, 1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 2}


def test_incidents_equal_linked_pairs(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(9000), rng.choice(["", *"abcdefgh"]), rng.choice(["", *"stuvwxyz"])) for _ in range(300)]
    pairs = [(i, f"{i}-{j}") for i in range(300) for j in range(300)
             if abs(rows[i][0] - rows[j][0]) <= 60
             and any(rows[i][k] and rows[i][k] == rows[j][k] for k in (1, 2))]
    # A pair is one link, whichever of its two failures comes first.
    groups = union_find([(i, "-".join(sorted(link.split("-")))) for i, link in pairs])
    got = incidents(spark, rows)
    firsts = {}
    for i in range(300):
        label = groups.get(i, i)
        firsts[label] = min(firsts.get(label, (10**6, 0)), (rows[i][0], i))
    assert got == {i: firsts[groups.get(i, i)][1] for i in range(300)}


def test_no_failures_no_incidents(spark):
    assert incidents(spark, []) == {}


def locks(spark, rows, failures=5, span_us=10 * MINUTE_US):
    logins = spark.createDataFrame([(user, s * SECOND_US, 0, i, failed) for i, (s, user, failed) in enumerate(rows)],
                                   "user_id string, us long, partition int, offset long, failed boolean")
    return sorted((r.user_id, r.us // SECOND_US, r.offset) for r in account_locks(logins, failures, span_us).collect())


def test_fifth_failure_within_the_span_locks(spark):
    assert locks(spark, [(s, "ann", True) for s in (0, 1, 2, 3, 599)]) == [("ann", 599, 4)]
    # The first failure no longer counts when exactly ten minutes old.
    assert locks(spark, [(s, "ann", True) for s in (0, 1, 2, 3, 600)]) == []
    # Successes neither count nor reset; users count on their own.
    rows = [(0, "ann", True), (1, "ann", False), *[(2, "bob", True)] * 4, *[(3, "ann", True)] * 4]
    assert locks(spark, rows) == [("ann", 3, 9)]


def test_refused_failures_do_not_lock_again(spark):
    rows = [(s, "ann", True) for s in range(0, 1300, 10)]
    # Locked at 40 until 640; the count starts anew there.
    assert locks(spark, rows) == [("ann", 40, 4), ("ann", 680, 68)]
    # Many failures of one moment lock once, at the fifth of them.
    assert locks(spark, [(7, "ann", True)] * 50) == [("ann", 7, 4)]


def test_locks_equal_a_replay_login_by_login(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(20000), rng.choice("ab"), rng.random() < .8) for _ in range(600)]
    want = []
    for user in "ab":
        counted, until = [], -1
        for s, i in sorted((s, i) for i, (s, u, failed) in enumerate(rows) if u == user and failed):
            if s >= until:
                counted.append(s)
                if sum(c > s - 600 for c in counted) >= 5:
                    want.append((user, s, i))
                    until = s + 600
    assert want and locks(spark, rows) == want
