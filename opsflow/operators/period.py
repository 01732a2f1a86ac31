"""Time range filtering for time series jobs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.clock import to_utc
from opsflow.functions.times import instant


@dataclass(frozen=True)
class Period:
    """An inclusive time range. ``start`` and ``end`` default to None, meaning unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def of(self, df: DataFrame, ts_col: str = "tick") -> DataFrame:
        """Filter to rows whose ``ts_col`` is in the period, allowing predicate pushdown."""
        if self.start is not None:
            df = df.where(F.col(ts_col) >= instant(self.start))
        if self.end is not None:
            df = df.where(F.col(ts_col) <= instant(self.end))
        return df

    def looking_back(self, lookback: timedelta) -> "Period":
        """Return the input period required by windows of length ``lookback``."""
        return Period(self.start and to_utc(self.start) - lookback, self.end)

    def open_ended(self) -> "Period":
        """Return the period with no end bound, for events that start in it but may end later."""
        return Period(self.start)


ALL_TIME = Period()
