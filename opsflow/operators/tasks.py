"""Shuffle and broadcast sizing based on row counts.

Spark sizes both by compressed bytes. Labels are highly repetitive, so sample and pod data are at
least fifty times larger in memory.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 250_000

# Tables up to this size use Spark's default sizing, as counting would cost more than it saves.
UNCOUNTED_BYTES = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which for a scan is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(
    df: DataFrame, row_count_expr: Column | None = None
) -> int | None:
    """Return a task count for ``df`` as a multiple of the core count, or None for a small table.

    Counts ``df`` eagerly. If processing produces more rows, pass an aggregate expression for that
    count as ``row_count_expr``.
    """
    if estimate_size_bytes(df) <= UNCOUNTED_BYTES:
        return None
    (total_rows,) = df.agg(
        F.count("*") if row_count_expr is None else row_count_expr
    ).first()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores * math.ceil((total_rows or 1) / ROWS_PER_TASK / num_cores)


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, if set, replacing the groupBy shuffle."""
    return df.repartition(tasks, *keys) if tasks else df


def with_lookup_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a small materialized lookup table, otherwise a sort-merge join.

    Use this when the other side of the join must never be broadcast.
    """
    return (
        F.broadcast(lookup_df)
        if lookup_df.count() <= MAX_BROADCAST_ROWS
        else lookup_df.hint("merge")
    )
