"""The time series evaluation grid and its time-based partitioning.

A *tick* is a multiple of ``step`` since the epoch. A window of length ``span`` at tick t is
(t - span, t]. A row's *slot* is the index of the first tick at or after its timestamp, so the row
falls in the windows of ``span / step`` consecutive ticks, its *reach*.

Ordered operations are never partitioned by series alone, since the data may be heavily skewed
towards one series. Ticks are grouped into *blocks*, and a row is assigned to its own block, and
also to the next if its reach crosses the boundary. Every block is then computed independently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.numbers import floor_div
from opsflow.functions.times import to_micros

STEP = timedelta(seconds=30)
MIN_BLOCK_DURATION = timedelta(hours=1)


def ceil_tick_index(ts: Column | str, step: timedelta) -> Column:
    """Return the index of the first tick at or after ``ts``."""
    return floor_div(F.unix_micros(ts) - 1, to_micros(step)) + 1


def tick_to_timestamp(tick_index: Column, step: timedelta) -> Column:
    """Convert a tick index to a timestamp."""
    return F.timestamp_micros(tick_index * to_micros(step))


def ceil_to_tick(ts: Column | str, step: timedelta) -> Column:
    """Return the timestamp of the first tick at or after ``ts``."""
    return tick_to_timestamp(ceil_tick_index(ts, step), step)


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer in ``[first, last]``, or no rows if ``last < first``."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def explode_interval_bounds(start: Column, end: Column) -> Column:
    """Explode an interval into two ``(at, sign)`` rows: ``(start, 1)`` and ``(end, -1)``."""
    start_event = F.struct(start.alias("at"), F.lit(1).alias("sign"))
    end_event = F.struct(end.alias("at"), F.lit(-1).alias("sign"))
    return F.inline(F.array(start_event, end_event))


@dataclass(frozen=True)
class WindowGrid:
    """Sliding windows of length ``span``, one every ``step``."""

    span: timedelta
    step: timedelta = STEP

    def __post_init__(self):
        if self.step <= timedelta(0) or self.span < self.step or self.span % self.step:
            raise ValueError(
                f"{self.span} is not a positive multiple of the step {self.step}"
            )

    @property
    def reach(self) -> int:
        """The number of windows that contain a given row."""
        return self.span // self.step

    @property
    def block_ticks(self) -> int:
        """Ticks per block, sized so at most a quarter of the rows are replicated to two blocks."""
        return max(4 * self.reach, MIN_BLOCK_DURATION // self.step)

    @property
    def block_start(self) -> Column:
        """The first tick index of a row's block."""
        return F.col("block") * self.block_ticks

    @property
    def block_end(self) -> Column:
        """The last tick index of a row's block."""
        return self.block_start + (self.block_ticks - 1)

    @property
    def last_reached(self) -> Column:
        """The index of the last tick in a row's block whose window contains the row."""
        return F.least(F.col("slot") + (self.reach - 1), self.block_end)

    def into_blocks(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``block`` with a window that contains its ``slot``."""
        first_block = floor_div(F.col("slot"), self.block_ticks)
        last_block = floor_div(F.col("slot") + (self.reach - 1), self.block_ticks)
        return df.withColumn("block", F.explode(F.sequence(first_block, last_block)))


def sliding_sums(
    df: DataFrame,
    ts_col: str,
    measures: Mapping[str, Column],
    grid: WindowGrid,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count`` and each measure's sum per key and ``tick``, omitting empty windows.

    Each slot's total is added once as it enters the window and subtracted once as it leaves, so a
    one-day window costs no more than a one-minute window. Measures should be integers or decimals,
    for which that subtraction is exact.
    """
    measures = {"row_count": F.lit(1), **measures}
    slot_totals = (
        df.where(F.col(ts_col).isNotNull())
        .groupBy(*keys, ceil_tick_index(ts_col, grid.step).alias("slot"))
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    )
    bounds = explode_interval_bounds(
        F.greatest("slot", grid.block_start), grid.last_reached + 1
    )
    deltas = grid.into_blocks(slot_totals).select("*", bounds)
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    running_totals = deltas.select(
        *keys,
        "at",
        F.lead("at").over(block_window).alias("until"),
        *[
            F.sum(F.col(name) * F.col("sign")).over(block_window).alias(name)
            for name in measures
        ],
    )
    return (
        running_totals.where(F.col("row_count") > 0)
        .withColumn("n", explode_range(F.col("at"), F.col("until") - 1))
        .select(
            *keys, tick_to_timestamp(F.col("n"), grid.step).alias("tick"), *measures
        )
    )
