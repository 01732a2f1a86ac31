"""Exact percentiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.logic import any_of
from opsflow.operators.joins import join_on

# Bins are 0.1% wide, so values from 1 to a million fill about 14,000 of them.
_BINS_PER_LOG_UNIT = 1000


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute one column per quantile q for each group, interpolated at position q * (n - 1).

    ``histogram`` has one row per group and value, with the frequency in ``weight_col``. Null
    values are ignored, and groups with only null values are omitted.

    Spark's built-in ``percentile`` holds all of a group's distinct values in one task's memory.
    This function first counts the values in narrow logarithmic bins. The cumulative count
    identifies the bins that contain the target ranks, and only those are sorted.
    """
    value = F.col(value_col).cast("double")
    binned = histogram.where(value.isNotNull()).select(
        *keys,
        value.alias("value"),
        F.col(weight_col).alias("weight"),
        (F.signum(value) * F.ceil(F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)).alias(
            "bin"
        ),
    )
    positions = {name: (F.col("total") - 1) * q for name, q in quantiles.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    group_window = Window.partitionBy(*keys)
    target_bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("end", F.sum("weight").over(group_window.orderBy("bin")))
        .withColumn("total", F.sum("weight").over(group_window))
        .where(any_of(_contains_rank(rank) for rank in ranks))
        .select(*keys, "bin", "total", (F.col("end") - F.col("weight")).alias("before"))
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    ranked = join_on(binned, target_bins, [*keys, "bin"]).withColumn(
        "end",
        F.col("before")
        + F.sum("weight").over(bin_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    agg_exprs = [
        _interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranked.groupBy(*keys, "total").agg(*agg_exprs).drop("total")


def _contains_rank(rank: Column) -> Column:
    """Return whether the zero-based ``rank`` is in the range ``[end - weight, end)``."""
    return (F.col("end") - F.col("weight") <= rank) & (rank < F.col("end"))


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("value")))
    interpolated = lower + (upper - lower) * (position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(interpolated)
