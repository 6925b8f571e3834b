"""Log-line expressions.

A login log line has five labelled fields separated by ``" | "``::

    user_id: U | timestamp: T | ip_address: A | action: X | message: M

T is the producer's local time with its offset, ``yyyy-MM-dd HH:mm:ss +HHMM``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FAILED = "login failed"
SUCCEEDED = "login succeeded"

# The five-field line.  U, T, A and X are the shortest texts that fit (lazy
# groups, tried left to right); M takes the rest and may contain "|".
LOG_LINE = (
    r"(?s)^user_id: (.*?) \| timestamp: (.*?) \| ip_address: (.*?)"
    r" \| action: (.*?) \| message: (.*)\z"
)
# Shape and parse pattern of the timestamp field.
LOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"
# A fitting line rewritten as its five fields joined by a control character.
_FIELD_SEP = "\u0001"
_JOINED_FIELDS = _FIELD_SEP.join(f"${i}" for i in range(1, 6))
# Template of a rendered line; the IP address is derived from the ids.
LOG_LINE_TEMPLATE = (
    "user_id: u%d | timestamp: %s +0000 | ip_address: 10.0.%d.%d | action: %s | message: %s"
)


def first_field(col: Column | str, delimiter: str = "|") -> Column:
    """Text before the first delimiter, or the whole value when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, delimiter, 1)


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of a Column).

    Catalyst copies an expression into every place that refers to it, so a
    parse referred to by several fields (and by a filter pushed below it)
    would run once per reference.  A lambda over a one-element array binds
    the value to a variable instead.
    """
    return F.transform(F.array(value), body)[0]


def log_line_groups(line: Column | str) -> Column:
    """The five groups of a line that fits the log pattern, as ``array<string>``,
    or null when it does not fit.

    The pattern runs once per line: a replace rewrites a fitting line as its
    five groups joined by U+0001 and leaves any other line as it is, and a
    split with limit 5 takes the groups apart.  A line that already holds
    U+0001 takes the slower path of one extract per group.
    """
    c = F.col(line) if isinstance(line, str) else line
    joined = F.split(F.regexp_replace(c, LOG_LINE, _JOINED_FIELDS), _FIELD_SEP, 5)
    fast = _bind(joined, lambda g: F.when(F.size(g) == F.lit(5), g))
    slow = F.when(c.rlike(LOG_LINE),
                  F.array(*[F.regexp_extract(c, LOG_LINE, i) for i in range(1, 6)]))
    return F.when(c.contains(_FIELD_SEP), slow).otherwise(fast)


def _fields(groups: Column) -> Column:
    raw_time = groups[1]
    event_time = F.when(raw_time.rlike(LOG_TIME_SHAPE),
                        F.try_to_timestamp(raw_time, F.lit(LOG_TIME_FORMAT)))
    return _bind(event_time, lambda t: _struct(groups, t))


def _struct(groups: Column, event_time: Column) -> Column:
    ok = F.coalesce(groups.isNotNull() & event_time.isNotNull(), F.lit(False))

    def field(i: int) -> Column:
        return F.when(ok, groups[i])

    return F.struct(
        ok.alias("ok"),
        field(0).alias("user_id"),
        F.when(ok, event_time).alias("event_time"),
        field(2).alias("ip_address"),
        field(3).alias("action"),
        field(4).alias("message"),
    )


def parse_log_line(line: Column | str) -> Column:
    """Parse a (stripped) line into a struct of its fields.

    Returns ``struct(ok, user_id, event_time, ip_address, action, message)``.
    ``ok`` is false, and every field null, when the line does not have the
    five-field shape or its timestamp does not parse, so a non-null action
    implies a well-formed line.  The pattern and the time parse each run
    once per evaluation of the struct (:func:`log_line_groups`).
    """
    return _bind(log_line_groups(line), _fields)


def render_log_line(event_id: Column, wall_clock: Column, user_id: Column, event_type: Column,
                    failure_type: str = "error") -> Column:
    """Render an event as a five-field log line.

    ``wall_clock`` must be a TIMESTAMP_NTZ holding UTC wall-clock time; the
    action is a failed login when ``event_type`` equals ``failure_type``.
    """
    action = F.when(event_type == F.lit(failure_type), F.lit(FAILED)).otherwise(F.lit(SUCCEEDED))
    return F.format_string(
        LOG_LINE_TEMPLATE,
        user_id,
        F.date_format(wall_clock, "yyyy-MM-dd HH:mm:ss"),
        F.pmod(user_id, F.lit(256)),
        F.pmod(event_id, F.lit(256)),
        action,
        event_type,
    )
