"""Resampling of labelled time series onto the tick grid, and operations across series.

Samples have ``metric``, ``labels``, ``ts`` and ``value``; the first two identify the series. They
may be out of order or duplicated. See :mod:`opsflow.operators.ticks` for slots and blocks.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.numbers import floor_div
from opsflow.functions.times import period_index
from opsflow.operators.tasks import spread, estimate_task_count
from opsflow.operators.ticks import (
    STEP,
    WindowGrid,
    explode_range,
    ceil_tick_index,
    tick_to_timestamp,
)

SERIES_KEYS = ("metric", "labels")
LOOKBACK = timedelta(minutes=5)


def drop_missing_samples(samples: DataFrame) -> DataFrame:
    """Drop samples whose value is NaN, which marks a failed scrape."""
    return samples.where(~F.isnan("value")).select(*SERIES_KEYS, "ts", "value")


def bucket_samples(
    samples: DataFrame, duration: timedelta, num_tasks: int | None = None
) -> DataFrame:
    """Collect sorted, distinct samples into ``points`` per series and ``slot`` of ``duration``.

    A point has the time in microseconds, ``us``, and the ``value``. Duplicates are removed during
    aggregation. Keep ``duration`` to minutes at most, since it bounds the array size.
    """
    point = F.struct(F.unix_micros("ts").alias("us"), "value")
    bucketed = drop_missing_samples(samples).withColumn(
        "slot", ceil_tick_index("ts", duration)
    )
    by_slot = spread(bucketed, num_tasks, *SERIES_KEYS, "slot").groupBy(
        *SERIES_KEYS, "slot"
    )
    return by_slot.agg(F.sort_array(F.collect_set(point)).alias("points"))


def pair_consecutive_points(samples: DataFrame) -> DataFrame:
    """Return each distinct sample as a ``point``, with the ``next`` one in its series, if any.

    Most pairs fall within one time bucket. Only the first and last points of each bucket are
    sorted across the whole series, so the sort is bounded by the time range, not the sample rate.
    """
    buckets = bucket_samples(samples, timedelta(minutes=5))
    points, index = F.col("points"), F.col("place")
    inner_pairs = buckets.withColumn(
        "place", explode_range(F.lit(1), F.size(points) - 1)
    ).select(
        *SERIES_KEYS, points[index - 1].alias("point"), points[index].alias("next")
    )
    endpoints = buckets.select(
        *SERIES_KEYS,
        "slot",
        points[0].alias("opening"),
        F.element_at(points, -1).alias("point")
    )
    next_point = F.lead("opening").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("slot")
    )
    return inner_pairs.unionByName(
        endpoints.select(*SERIES_KEYS, "point", next_point.alias("next"))
    )


def instant_values(
    samples: DataFrame, lookback: timedelta = LOOKBACK, step: timedelta = STEP
) -> DataFrame:
    """Return the latest ``value`` and ``sampled_at`` within ``lookback`` per series and ``tick``.

    Only the last sample of a slot can be the latest at a tick, so the rest are dropped before the
    sort. Each remaining sample is then forward-filled no further than the next one.
    """
    return _values_by_block(samples, WindowGrid(lookback, step), SERIES_KEYS).drop(
        "block"
    )


def _values_by_block(
    samples: DataFrame, grid: WindowGrid, partition_keys: Sequence[str]
) -> DataFrame:
    """Return instant values with their ``block``, co-located by ``partition_keys`` and block."""
    step = grid.step
    num_tasks = estimate_task_count(samples)
    latest = (
        drop_missing_samples(samples)
        .withColumn("slot", ceil_tick_index("ts", step))
        .transform(spread, num_tasks, *SERIES_KEYS, "slot")
        .groupBy(*SERIES_KEYS, "slot")
        .agg(F.max_by("value", "ts").alias("value"), F.max("ts").alias("sampled_at"))
    )
    next_slot = F.lead("slot").over(
        Window.partitionBy(*SERIES_KEYS, "block").orderBy("slot")
    )
    return (
        grid.into_blocks(latest)
        .transform(spread, num_tasks, *partition_keys, "block")
        .withColumn("until", F.least(next_slot - 1, grid.last_reached))
        .withColumn(
            "n", explode_range(F.greatest("slot", grid.block_start), F.col("until"))
        )
        .select(
            *SERIES_KEYS,
            "block",
            tick_to_timestamp(F.col("n"), step).alias("tick"),
            "value",
            "sampled_at"
        )
    )


def pivot_metrics(samples: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Pivot the instant values of several metrics into columns, per label set and tick.

    ``metrics`` maps column names to metric names. This aligns series for arithmetic in one scan;
    a metric without a value at that tick is null.
    """
    selected = samples.where(F.col("metric").isin(*metrics.values()))
    values = _values_by_block(selected, WindowGrid(LOOKBACK), ["labels"])
    columns = [
        F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(name)
        for name, metric in metrics.items()
    ]
    return values.groupBy("labels", "block", "tick").agg(*columns).drop("block")


def find_absent_ticks(
    samples: DataFrame,
    tested: DataFrame,
    lookback: timedelta = LOOKBACK,
    step: timedelta = STEP,
) -> DataFrame:
    """Return the inclusive ranges, ``tick`` to ``through``, in which ``samples`` have no value.

    Checks the time range from the earliest to the latest ``ts`` in ``tested``. An empty block
    produces a single row, which keeps long gaps cheap.
    """
    grid = WindowGrid(lookback, step)
    bounds = tested.agg(
        ceil_tick_index(F.min("ts"), step).alias("first"),
        period_index(F.max("ts"), step).alias("last"),
    )
    first_block, last_block = (
        floor_div(F.col(column), grid.block_ticks) for column in bounds.columns
    )
    slots = (
        drop_missing_samples(samples)
        .select(ceil_tick_index("ts", step).alias("slot"))
        .distinct()
    )
    present_ticks = (
        grid.into_blocks(slots)
        .groupBy("block")
        .agg(
            F.flatten(F.collect_list(F.sequence("slot", grid.last_reached))).alias(
                "present"
            )
        )
    )
    start = F.greatest("first", grid.block_start)
    end = F.least("last", grid.block_end)
    is_empty_block = F.col("present").isNull()
    gaps = F.array_except(F.sequence(start, end), "present")
    return (
        bounds.where(F.col("first") <= F.col("last"))
        .withColumn("block", explode_range(first_block, last_block))
        .join(present_ticks, "block", "left")
        .withColumn(
            "n", F.explode(F.when(is_empty_block, F.array(start)).otherwise(gaps))
        )
        .select(
            tick_to_timestamp(F.col("n"), step).alias("tick"),
            tick_to_timestamp(
                F.when(is_empty_block, end).otherwise(F.col("n")), step
            ).alias("through"),
        )
    )


def histogram_quantiles(
    buckets: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    tolerance: float = 0,
) -> DataFrame:
    """Interpolate quantiles per key from cumulative buckets with ``bound`` and ``total``.

    Independently scraped buckets can have non-monotonic totals, so a running maximum is applied.
    A quantile in the infinite bucket is the highest finite bound. The result is null if there is
    no infinite bucket with observations, or no finite bucket. A total that is below a quantile's
    rank by at most ``tolerance`` times the rank is treated as equal to it.
    """
    bound, total = F.col("bound"), F.col("total")
    is_infinite = bound == float("inf")
    bucket_window = Window.partitionBy(*keys).orderBy("bound")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    monotonic = buckets.withColumn(
        "total", F.max(total).over(bucket_window)
    ).withColumns(
        {
            "bound_below": F.lag(bound).over(bucket_window),
            "total_below": F.lag(total, default=0.0).over(bucket_window),
            "observations": F.max(F.when(is_infinite & (total > 0), total)).over(
                full_window
            ),
        }
    )

    def estimate_quantile(q: float) -> Column:
        rank = F.col("observations") * q
        lower_bound = F.coalesce("bound_below", F.lit(0.0))
        total_below = F.col("total_below")
        fraction = F.try_divide(
            rank - total_below, F.greatest(total, rank) - total_below
        )
        estimate = F.when(is_infinite, F.col("bound_below")).otherwise(
            lower_bound + (bound - lower_bound) * fraction
        )
        return F.min_by(estimate, F.when(total >= rank * (1 - tolerance), bound))

    return monotonic.groupBy(*keys).agg(
        *[estimate_quantile(q).alias(name) for name, q in quantiles.items()]
    )
