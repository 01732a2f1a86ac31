"""Column min/max bounds, used to prune the scan of another table."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_min_max(df: DataFrame, column: Column | str) -> tuple[Any, Any]:
    """Return a column's min and max, or ``(None, None)``. Timestamps are timezone-aware.

    The values are collected eagerly because data skipping requires literals. A filter on two
    subqueries over the same table is not pushed down to the file scan.
    """
    (row,) = (
        df.agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .toArrow()
        .to_pylist()
    )
    return row["low"], row["high"]
