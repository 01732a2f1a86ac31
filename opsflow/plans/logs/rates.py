"""Windowed log line counts and rates per pod. The window at tick t covers (t - span, t]."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.times import to_interval_string, shift_timestamp
from opsflow.operators.ticks import WindowGrid, ceil_to_tick

ERROR_MARKER = "ERROR"
ERROR_WINDOWS = WindowGrid(span=timedelta(minutes=5), step=timedelta(minutes=1))


def count_error_lines(
    logs: DataFrame,
    marker: str = ERROR_MARKER,
    grid: WindowGrid = ERROR_WINDOWS,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Count the lines containing ``marker`` per pod and tick, as ``error_lines``.

    For streaming input, set ``lateness`` to the watermark delay after which a window is finalized
    and late lines are dropped.
    """
    # Spark windows are [start, end). Shift timestamps back one microsecond to get (start, end].
    errors = logs.where(F.col("line").contains(marker)).select(
        "namespace", "pod", shift_timestamp("ts", -timedelta.resolution).alias("ts")
    )
    if lateness is not None:
        errors = errors.withWatermark("ts", to_interval_string(lateness))
    window = F.window(
        "ts", to_interval_string(grid.span), to_interval_string(grid.step)
    )
    return (
        errors.groupBy("namespace", "pod", window)
        .agg(F.count("*").alias("error_lines"))
        .select("namespace", "pod", F.col("window.end").alias("tick"), "error_lines")
    )


def with_rate(counts: DataFrame, grid: WindowGrid = ERROR_WINDOWS) -> DataFrame:
    """Add a ``lines_per_second`` column to the output of :func:`count_error_lines`."""
    return counts.withColumn(
        "lines_per_second", F.col("error_lines") / grid.span.total_seconds()
    )


def compute_hourly_volume(logs: DataFrame) -> DataFrame:
    """Count log lines per pod and hour."""
    hour_end = ceil_to_tick("ts", timedelta(hours=1)).alias("hour_end")
    return logs.groupBy("namespace", "pod", hour_end).agg(
        F.count("*").alias("line_count")
    )
