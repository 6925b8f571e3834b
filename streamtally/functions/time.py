"""Time arithmetic that does not depend on the session time zone.

Windows are epoch-aligned, so they are computed on epoch microseconds rather
than through calendar functions that read ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (an instant)."""
    return F.unix_micros(_col(ts))


def ntz_epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ read as UTC wall-clock time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(ts))


def floor_to(us: Column, size_us: int) -> Column:
    """Largest multiple of ``size_us`` at or below ``us`` (works before 1970 too)."""
    return us - F.pmod(us, F.lit(size_us))


def bucket_start_ms(ts: Column | str, size_us: int) -> Column:
    """Epoch-millisecond start of the epoch-aligned bucket of ``size_us`` holding ``ts``."""
    return F.floor(floor_to(epoch_micros(ts), size_us) / F.lit(1000)).cast("long")


def bucket_start_ts(ts: Column | str, size_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_us`` holding ``ts``, as a timestamp."""
    return F.timestamp_micros(floor_to(epoch_micros(ts), size_us))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(epoch_micros(ts) / F.lit(DAY_US)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    days = F.floor(_col(ms) / F.lit(86_400_000)).cast("int")
    return F.date_from_unix_date(days)
