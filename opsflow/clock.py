"""The as-of timestamp for reports.

Jobs take an ``as_of`` timestamp instead of reading the wall clock, so reruns and backfills produce
the same result as the original run.
"""

from datetime import UTC, date, datetime

DEFAULT_AS_OF = datetime(2026, 7, 15, tzinfo=UTC)


def to_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates become midnight; naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        return datetime(value.year, value.month, value.day, tzinfo=UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
