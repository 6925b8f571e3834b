"""Log-line parsing and rendering: golden lines, the slow path for lines that
hold the internal field separator, and rendering followed by parsing."""

from __future__ import annotations

import datetime as dt

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions.logs import LOG_LINE, first_field, parse_log_line, render_log_line

UTC = dt.timezone.utc


def parse_rows(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    return [r["p"] for r in df.select("i", parse_log_line("line").alias("p")).orderBy("i").collect()]


def test_well_formed_line(spark):
    line = ("user_id: ann | timestamp: 2026-03-04 12:53:11 +0100 | ip_address: 10.0.0.7"
            " | action: login failed | message: red fox jumps")
    p = parse_rows(spark, [line])[0]
    assert p["ok"] is True
    assert p["user_id"] == "ann"
    assert p["ip_address"] == "10.0.0.7"
    assert p["action"] == "login failed"
    assert p["message"] == "red fox jumps"
    assert p["event_time"].replace(tzinfo=UTC) == dt.datetime(2026, 3, 4, 11, 53, 11, tzinfo=UTC) \
        or p["event_time"] == dt.datetime(2026, 3, 4, 11, 53, 11)


def test_message_keeps_extra_pipes_and_empty_user_is_allowed(spark):
    line = ("user_id:  | timestamp: 2026-03-04 12:53:11 -0500 | ip_address: a | action: x"
            " | message: a | b | message: c")
    p = parse_rows(spark, [line])[0]
    assert p["ok"] and p["user_id"] == "" and p["message"] == "a | b | message: c"


BAD = [
    "user_id: ann | timestamp: yesterday | ip_address: a | action: x | message: m",
    "user_id: ann | timestamp: 2026-03-04 12:53:11 | ip_address: a | action: x | message: m",
    "user_id: ann | ip_address: a | timestamp: 2026-03-04 12:53:11 +0000 | action: x | message: m",
    "user_id: ann | timestamp: 2026-03-04 12:53:11 +0000 | ip_address: a | action: x",
    "ann | 2026-03-04 12:53:11 +0000 | a | x | m",
    "",
    "user_id: ann | timestamp: 2026-02-30 12:53:11 +0000 | ip_address: a | action: x | message: m",
]


def test_malformed_lines_have_no_fields(spark):
    for p in parse_rows(spark, BAD):
        assert p["ok"] is False
        assert all(p[f] is None for f in ("user_id", "event_time", "ip_address", "action", "message"))


def test_separator_in_line_takes_the_exact_path(spark):
    # Made-up lines that hold U+0001, the parser's internal field separator.
    lines = [
        "user_id: a\u0001b | timestamp: 2026-03-04 12:53:11 +0000 | ip_address: i | action: x"
        " | message: m\u0001n",
        "no fields here \u0001",
    ]
    good, bad = parse_rows(spark, lines)
    assert good["ok"] and good["user_id"] == "a\u0001b" and good["message"] == "m\u0001n"
    assert bad["ok"] is False


FIELD = st.text(st.sampled_from(list("ab |:ü\u0001x-")), max_size=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(FIELD, FIELD, FIELD, FIELD), min_size=1, max_size=30))
def test_fields_match_the_pattern(spark, rows):
    """Whatever the fields hold, the parsed fields are the pattern's groups."""
    lines = [f"user_id: {u} | timestamp: 2026-03-04 00:00:0{len(a) % 10} +0000 | ip_address: {a}"
             f" | action: {x} | message: {m}" for u, a, x, m in rows]
    pattern = regex.compile(LOG_LINE.replace(r"\z", r"\Z"))
    for line, p in zip(lines, parse_rows(spark, lines)):
        m = pattern.match(line)
        assert p["ok"] == (m is not None)
        if m:
            assert (p["user_id"], p["ip_address"], p["action"], p["message"]) == \
                (m.group(1), m.group(3), m.group(4), m.group(5))


def test_first_field_keeps_label_and_space(spark):
    df = spark.createDataFrame([("user_id: ann | x",), ("no pipe",), ("|lead",)], "s string")
    got = [r[0] for r in df.select(first_field("s")).collect()]
    assert got == ["user_id: ann ", "no pipe", ""]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**5),
                          st.datetimes(dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1)),
                          st.sampled_from(["error", "click", "view"])),
                min_size=1, max_size=30))
def test_render_then_parse_round_trip(spark, events):
    """Parsing a rendered event gives back its user, time and outcome."""
    rows = [(e, u, t.replace(microsecond=0), k) for e, u, t, k in events]
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, event_type string")
    line = render_log_line(F.col("event_id"), F.col("ts"), F.col("user_id"), F.col("event_type"))
    out = df.select("event_id", "user_id", "ts", "event_type",
                    parse_log_line(line).alias("p")).collect()
    for r in out:
        p = r["p"]
        assert p["ok"]
        assert p["user_id"] == f"u{r['user_id']}"
        assert p["event_time"] == r["ts"]
        assert p["action"] == ("login failed" if r["event_type"] == "error" else "login succeeded")
        assert p["message"] == r["event_type"]
