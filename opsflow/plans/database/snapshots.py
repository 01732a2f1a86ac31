"""Helpers for the array columns in snapshots of a server's statistics views."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def explode_latest_snapshot(snapshots: DataFrame, column: str) -> DataFrame:
    """Explode an array column from each server's latest snapshot, dropping null entries.

    The ``place`` column holds each entry's array index.
    """
    latest = snapshots.groupBy("instance").agg(
        F.max("captured_at").alias("captured_at"),
        F.max_by(column, "captured_at").alias(column),
    )
    return (
        latest.select(
            "instance", "captured_at", F.posexplode(column).alias("place", "entry")
        )
        .where(F.col("entry").isNotNull())
        .select("instance", "captured_at", "place", "entry.*")
    )


def rank_per_server(
    entries: DataFrame, order_by: Column, k: int | None = None
) -> DataFrame:
    """Rank each server's entries in ``position``, keeping the top ``k`` if given.

    Ties are broken by array index. A server's entries all come from a single row, which bounds
    the window partition size and avoids an extra shuffle.
    """
    position = F.row_number().over(
        Window.partitionBy("instance").orderBy(order_by, "place")
    )
    ranked = entries.withColumn("position", position)
    return ranked if k is None else ranked.where(F.col("position") <= k)
