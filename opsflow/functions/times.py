"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsflow.clock import to_utc
from opsflow.functions.numbers import floor_div
from opsflow.functions.text import is_full_match

MICROS_PER_SECOND = 1_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def instant(moment: date | datetime) -> Column:
    """Build a timestamp literal; see :func:`opsflow.clock.to_utc` for dates and naive datetimes."""
    return F.timestamp_micros(F.lit(to_micros(to_utc(moment) - _EPOCH)))


def in_time_range(ts: str, start: date | datetime, end: date | datetime) -> Column:
    """Check ``start <= ts < end``, allowing predicate pushdown to file and database scans."""
    return (F.col(ts) >= instant(start)) & (F.col(ts) < instant(end))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by a fixed duration, regardless of DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of ``duration`` between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(duration))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, timedelta(days=1)).cast("int"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, or return null. A plain cast is more lenient."""
    return F.when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def week_start(day: Column, first_weekday: int = 0) -> Column:
    """Return the latest date on or before ``day`` that falls on ``first_weekday`` (Monday is 0)."""
    return F.date_sub(day, F.pmod(F.weekday(day) - first_weekday, F.lit(7)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
