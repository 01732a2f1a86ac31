"""Find runs of consecutive ticks at which a condition holds (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.times import shift_timestamp
from opsflow.operators.ticks import STEP, explode_interval_bounds


def merge_consecutive_ticks(
    ticks: DataFrame, keys: Sequence[str], step: timedelta = STEP
) -> DataFrame:
    """Return the ``first_tick`` and ``last_tick`` of each maximal run of consecutive ticks.

    ``ticks`` holds inclusive intervals ``[tick, through]``, which must not overlap within a key.
    Each emits +1 at its start and -1 one step after its end. Inside a run these cancel out, mostly
    before the shuffle, so only the run boundaries need to be sorted.
    """
    boundaries = (
        ticks.select(
            *keys,
            explode_interval_bounds(F.col("tick"), shift_timestamp("through", step))
        )
        .groupBy(*keys, "at")
        .agg(F.sum("sign").alias("sign"))
        .where(F.col("sign") != 0)
    )
    next_boundary = F.lead("at").over(Window.partitionBy(*keys).orderBy("at"))
    return (
        boundaries.withColumn("last_tick", shift_timestamp(next_boundary, -step))
        .where(F.col("sign") > 0)
        .select(*keys, F.col("at").alias("first_tick"), "last_tick")
    )


def with_active_since(
    ticks: DataFrame, keys: Sequence[str], step: timedelta = STEP
) -> DataFrame:
    """Set ``active_since`` to the first tick of each row's run.

    If the first row of a run already has a value in that column, it is preserved, which allows
    resuming an earlier evaluation. Regardless of sampling rate, a key has one row per tick, or one
    per tick interval if there is a ``through`` column.
    """
    window = Window.partitionBy(*keys).orderBy("tick")
    end_col = "through" if "through" in ticks.columns else "tick"
    is_consecutive = shift_timestamp(F.lag(end_col).over(window), step).eqNullSafe(
        F.col("tick")
    )
    start = (
        F.coalesce("active_since", "tick")
        if "active_since" in ticks.columns
        else F.col("tick")
    )
    return ticks.withColumn("active_since", F.when(~is_consecutive, start)).withColumn(
        "active_since", F.last("active_since", ignorenulls=True).over(window)
    )
