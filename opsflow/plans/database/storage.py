"""Table and index sizes, and index usage statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import is_true
from opsflow.functions.numbers import format_bytes
from opsflow.plans.database.snapshots import explode_latest_snapshot, rank_per_server


def rank_indexes_by_scans(snapshots: DataFrame) -> DataFrame:
    """Rank each server's indexes from least to most scanned."""
    indexes = explode_latest_snapshot(snapshots, "relations").where(
        F.col("index_name").isNotNull()
    )
    return rank_per_server(indexes, F.asc_nulls_last("idx_scan")).select(
        "instance",
        "position",
        "schema_name",
        "table_name",
        "index_name",
        format_bytes(F.col("bytes")).alias("index_size"),
        "idx_scan",
        "idx_tup_read",
        "idx_tup_fetch",
        is_true(F.col("idx_scan") == 0).alias("unused"),
    )


def get_table_sizes(snapshots: DataFrame) -> DataFrame:
    """Return each table's data, index and total size, in bytes and in human-readable form."""
    is_index = F.col("index_name").isNotNull()
    size_filters = {"table": ~is_index, "index": is_index, "total": F.lit(True)}
    size_aggs = [
        F.coalesce(F.sum(F.when(condition, F.col("bytes"))), F.lit(0)).alias(
            f"{kind}_bytes"
        )
        for kind, condition in size_filters.items()
    ]
    return (
        explode_latest_snapshot(snapshots, "relations")
        .groupBy("instance", "schema_name", "table_name")
        .agg(*size_aggs)
        .withColumns(
            {
                f"{kind}_size": format_bytes(F.col(f"{kind}_bytes"))
                for kind in size_filters
            }
        )
    )
