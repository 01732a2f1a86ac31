"""Growth of counters, which fall back to zero when their process restarts.

Sliding windows are not computed by copying each sample into all its windows, which for 30 days at
hourly ticks would be 720 copies. Running totals are kept along each series instead, and a window
is put together from the totals at its two ends. See :mod:`opsflow.operators.ticks`.

Counts are the difference of two totals. Growth is never subtracted, because one huge sample would
then spoil every later window. Time is cut into *chunks* as long as a window instead, so that any
window is the tail of one chunk plus the head of the next.
"""

from datetime import datetime, timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.numbers import floor_div
from opsflow.functions.times import instant, to_micros, period_index
from opsflow.operators.series import SERIES_KEYS, bucket_samples, drop_missing_samples
from opsflow.operators.tasks import spread, estimate_task_count
from opsflow.operators.ticks import (
    STEP,
    WindowGrid,
    explode_range,
    ceil_tick_index,
    tick_to_timestamp,
)

_COUNT_MEASURES = ("pairs", "changes")
_MEASURES = (*_COUNT_MEASURES, "growth")


def growth(before: Column, after: Column) -> Column:
    """What a counter gained between two samples. After a drop it counted up from zero."""
    return F.when(after < before, after).otherwise(after - before)


def _pair_measures(before: Column, after: Column) -> dict[str, Column]:
    """What one pair of consecutive samples adds to each measure; nothing if ``before`` is null."""
    return {
        "pairs": before.isNotNull().cast("int"),
        "changes": F.when(after != before, 1).otherwise(0),
        "growth": F.coalesce(growth(before, after), F.lit(0.0)),
    }


def _estimate_sort_rows(grid: WindowGrid) -> Column:
    """An aggregate of the samples: their number, or with long steps the ticks that they reach."""
    samples = F.count("*")
    slot = ceil_tick_index("ts", grid.step)
    if grid.step <= STEP:
        return samples
    ticks = F.approx_count_distinct(F.xxhash64(*SERIES_KEYS)) * (
        F.max(slot) - F.min(slot) + grid.reach
    )
    return F.greatest(samples, F.least(samples * grid.reach, ticks))


def _build_segments(
    samples: DataFrame, step: timedelta, tasks: int | None
) -> DataFrame:
    """Runs of samples within one slot, as their two ends and their measures.

    With short steps each sample stands alone, which needs no shuffle. Long steps make long blocks,
    so there each slot is condensed first.
    """
    if step <= STEP:
        point = {"us": F.unix_micros("ts"), "value": F.col("value")}
        return drop_missing_samples(samples).select(
            *SERIES_KEYS,
            ceil_tick_index("ts", step).alias("slot"),
            *[point[f].alias(f"{end}_{f}") for end in ("first", "last") for f in point],
            *[F.lit(0).alias(name) for name in _MEASURES],
        )
    # Long steps are condensed in two goes, so that no bunch spans more than half a minute.
    length = timedelta(microseconds=gcd(to_micros(step), to_micros(STEP)))
    points = F.col("points")

    def summed(name: str) -> Column:
        def add(total: Column, i: Column) -> Column:
            return (
                total + _pair_measures(points[i - 1]["value"], points[i]["value"])[name]
            )

        total = F.aggregate(F.sequence(F.lit(1), F.size(points) - 1), F.lit(0.0), add)
        return F.when(F.size(points) > 1, total).otherwise(0.0)

    ends = {"first": points[0], "last": F.element_at(points, -1)}
    short = bucket_samples(samples, length, tasks).select(
        *SERIES_KEYS,
        ceil_tick_index(tick_to_timestamp(F.col("slot"), length), step).alias("slot"),
        *[
            point[f].alias(f"{end}_{f}")
            for end, point in ends.items()
            for f in ("us", "value")
        ],
        *[summed(name).alias(name) for name in _MEASURES],
    )
    before = F.lag("last_value").over(
        Window.partitionBy(*SERIES_KEYS, "slot").orderBy("first_us")
    )
    links = _pair_measures(F.col("before"), F.col("first_value"))
    return (
        spread(short, tasks, *SERIES_KEYS, "slot")
        .withColumn("before", before)
        .groupBy(*SERIES_KEYS, "slot")
        .agg(
            F.min("first_us").alias("first_us"),
            F.min_by("first_value", "first_us").alias("first_value"),
            F.max("last_us").alias("last_us"),
            F.max_by("last_value", "last_us").alias("last_value"),
            *[F.sum(link + F.col(name)).alias(name) for name, link in links.items()],
        )
    )


def _running_totals(
    stretches: DataFrame, grid: WindowGrid, tasks: int | None
) -> DataFrame:
    """Per block and stretch, what a window needs that ends with it or starts just after it."""
    slot = F.col("slot")
    chunk = floor_div(slot, grid.reach)
    placed = spread(grid.into_blocks(stretches), tasks, *SERIES_KEYS, "block")
    placed = placed.withColumns({"chunk": chunk, "chunk_back": -chunk})
    # Windows over the block and over its chunks are worded so that they share their sorts.
    block = Window.partitionBy(*SERIES_KEYS, "block")
    in_order = block.orderBy("chunk", "first_us")
    backwards = block.orderBy("chunk_back", F.desc("first_us"))
    up_to_here = (Window.unboundedPreceding, 0)
    so_far = in_order.rowsBetween(*up_to_here)
    head = Window.partitionBy(*SERIES_KEYS, "block", "chunk").orderBy("first_us")
    tail = Window.partitionBy(*SERIES_KEYS, "block", "chunk_back").orderBy(
        F.desc("first_us")
    )

    follows_closely = slot - F.lag(slot).over(in_order) < grid.reach
    linked = placed.withColumns(
        {
            "is_copy": F.lag("first_us").over(in_order).eqNullSafe(F.col("first_us")),
            "before": F.when(follows_closely, F.lag("last_value").over(in_order)),
            "followed": F.lead(slot).over(in_order) - slot < grid.reach,
        }
    )
    # A sample that shares no window with another adds to no result.
    shares_window = (
        F.col("before").isNotNull() | F.col("followed") | (F.col("pairs") > 0)
    )
    linked = linked.where(shares_window & ~F.col("is_copy"))

    links = _pair_measures(F.col("before"), F.col("first_value"))
    gain = links["growth"]
    stays = F.lead("chunk").over(in_order) == F.col("chunk")
    columns = {
        "until": F.least(F.lead(slot).over(in_order) - 1, grid.last_reached),
        "next_us": F.lead("first_us").over(in_order),
        "next_value": F.lead("first_value").over(in_order),
        "opening_us": F.first("first_us").over(so_far),
        "opening_value": F.first("first_value").over(so_far),
        "gain_before": F.when(
            F.lag("chunk").over(in_order) == F.col("chunk"), gain
        ).otherwise(0),
        "gain_after": F.when(stays, F.lead(gain).over(in_order)).otherwise(0),
    }
    for name in _COUNT_MEASURES:
        columns[f"{name}_to_last"] = F.sum(links[name] + F.col(name)).over(so_far)
        columns[f"{name}_next_link"] = F.lead(links[name]).over(in_order)
    heads = {
        "head": F.sum(F.col("gain_before") + F.col("growth")).over(
            head.rowsBetween(*up_to_here)
        ),
        "gain_into_chunk": F.first(gain).over(head.rowsBetween(*up_to_here)),
    }
    own_tail = F.sum(F.col("growth") + F.col("gain_after")).over(
        tail.rowsBetween(*up_to_here)
    )
    whole_block = backwards.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tails = {
        "next_tail": F.lag("tail").over(backwards),
        "opening_tail": F.last("tail").over(whole_block),
    }
    totals = linked.withColumns(columns).withColumns(heads)
    return totals.withColumn("tail", own_tail).withColumns(tails)


def compute_window_stats(
    samples: DataFrame,
    span: timedelta,
    step: timedelta = STEP,
    until: datetime | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per series and ``tick``, up to ``until``, whose window holds at least two samples.

    ``pairs`` counts the pairs of consecutive samples, ``changes`` those that differ, and ``growth``
    is the counter's gain. ``first_us``, ``first_value`` and ``last_us`` describe the two ends.
    Unless ``tasks`` says how many share the work, a large table is counted at once to find out.
    """
    grid = WindowGrid(span, step)
    tasks = tasks or estimate_task_count(samples, _estimate_sort_rows(grid))
    totals = _running_totals(_build_segments(samples, step, tasks), grid, tasks)
    # Each stretch yields the ticks at which it is the latest, at most `reach` of them. So the row
    # `reach` places back is the last stretch before the window, even across a gap in the series.
    dense = totals.withColumn("n", explode_range(F.col("slot"), F.col("until")))
    if until is not None:
        dense = dense.where(F.col("n") <= period_index(instant(until), step))
    by_tick = Window.partitionBy(*SERIES_KEYS, "block").orderBy("n")

    def at_window_start(column: Column, at_block_start: Column) -> Column:
        return F.coalesce(F.lag(column, grid.reach).over(by_tick), at_block_start)

    def inside(name: str) -> Column:
        to_last = F.col(f"{name}_to_last")
        return to_last - at_window_start(to_last + F.col(f"{name}_next_link"), F.lit(0))

    windows = dense.withColumns(
        {
            "first_us": at_window_start(F.col("next_us"), F.col("opening_us")),
            "first_value": at_window_start(F.col("next_value"), F.col("opening_value")),
            "tail": at_window_start(F.col("next_tail"), F.col("opening_tail")),
            **{name: inside(name) for name in _COUNT_MEASURES},
        }
    )
    first_chunk = floor_div(
        ceil_tick_index(F.timestamp_micros("first_us"), step), grid.reach
    )
    gain = (
        F.when(first_chunk == floor_div(F.col("n"), grid.reach), F.col("head"))
        .when(first_chunk == F.col("chunk"), F.col("tail"))
        .otherwise(F.col("tail") + F.col("gain_into_chunk") + F.col("head"))
    )
    return windows.where(
        (F.col("n") >= grid.block_start) & (F.col("pairs") > 0)
    ).select(
        *SERIES_KEYS,
        tick_to_timestamp(F.col("n"), step).alias("tick"),
        F.col("pairs").cast("bigint"),
        F.col("changes").cast("bigint"),
        gain.alias("growth"),
        "first_us",
        "first_value",
        "last_us",
    )


def compute_counter_rates(
    samples: DataFrame,
    span: timedelta,
    step: timedelta = STEP,
    until: datetime | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Per series and ``tick``: the ``increase`` over ``span``, and its ``rate`` per second.

    The gain between the window's first and last sample is stretched to an edge that is less than
    1.1 mean sample gaps away, and otherwise by half a gap. It is never stretched back beyond the
    point at which the counter would have been zero.
    """
    pairs = F.col("pairs")
    gain = F.col("growth")
    first_value = F.col("first_value")
    covered = (F.col("last_us") - F.col("first_us")).cast("double")

    def extension(to_edge: Column) -> Column:
        to_edge = to_edge.cast("double")
        return F.when(to_edge * pairs * 10 < covered * 11, to_edge).otherwise(
            covered / pairs / 2
        )

    end = F.unix_micros("tick")
    to_zero = F.when((gain > 0) & (first_value >= 0), covered * first_value / gain)
    left = F.least(extension(F.col("first_us") - (end - to_micros(span))), to_zero)
    right = extension(end - F.col("last_us"))
    return (
        compute_window_stats(samples, span, step, until, tasks)
        .select(
            *SERIES_KEYS,
            "tick",
            (gain * (covered + left + right) / covered).alias("increase"),
        )
        .withColumn("rate", F.col("increase") / span.total_seconds())
    )
