"""Deduplication by key, top-k selection and global row numbering."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.sources.scratch import materialize

_NUM_SALT_BUCKETS = 1024


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is independent of row order. Using an aggregate
    means each task shuffles only one row per key, regardless of how many versions the key has.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_best")
    )
    return max_rows.select(
        *[c if c in keys else F.col("_best")[c].alias(c) for c in df.columns]
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``position``.

    Spark applies a rank filter in each task before the shuffle, so a skewed group shuffles only
    ``k`` rows per task. That optimization is disabled above a threshold, so larger values of ``k``
    use a salted first pass.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALT_BUCKETS))
        df = _rank_and_limit(df, [*keys, salt], order, k).drop("position")
    return _rank_and_limit(df, keys, order, k)


def _rank_and_limit(
    df: DataFrame, keys: Sequence, order: Sequence[Column], k: int
) -> DataFrame:
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= k)


def top_k_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the global top ``k`` rows with a leading ``position``, computed after the limit."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number, ``position``, without moving all rows to one partition.

    The rows are globally sorted and materialized with an ID that is sequential within each
    partition. A per-partition offset, based on the row counts of the preceding partitions, turns
    that ID into the position. ``order`` should be unique, because tied rows cannot be split across
    partitions.
    """
    indexed = materialize(
        df.orderBy(*order).withColumns(
            {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_part").agg(F.count("*"), F.max("_place")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    cumulative_count = 0
    for partition_id, row_count, max_row_id in partition_stats:
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_row_id
    position = F.col("_place") + F.lit(offsets)[F.col("_part")]
    return indexed.select(*df.columns, position.alias("position"))
