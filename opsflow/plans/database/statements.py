"""Execution statistics and performance rankings for SQL statements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions import json
from opsflow.functions.numbers import trunc_div
from opsflow.plans.database.snapshots import explode_latest_snapshot, rank_per_server

STATISTICS_VIEW = "pg_stat_statements"

_STRING_LITERAL_PATTERN = r"(?:'[^']*+')++"
_NUMERIC_LITERAL_PATTERN = r"(?<![A-Za-z0-9_$])[0-9]+(?:\.[0-9]+)?"


def normalize_query(query: Column) -> Column:
    """Replace the string and numeric literals in a query with ``?`` placeholders."""
    return F.regexp_replace(
        F.regexp_replace(query, _STRING_LITERAL_PATTERN, "?"),
        _NUMERIC_LITERAL_PATTERN,
        "?",
    )


def compute_execution_stats(logs: DataFrame) -> DataFrame:
    """Aggregate logged calls, rows and timings by namespace and normalized statement."""
    executions = json.parse_json_objects(logs, "line", "query", "exec_ms").select(
        "namespace",
        json.string_at("doc", "query").alias("query"),
        json.number_at("doc", "exec_ms").alias("ms"),
        F.coalesce(json.integer_at("doc", "rows"), F.lit(0)).alias("rows"),
    )
    return (
        executions.dropna()
        .groupBy("namespace", normalize_query(F.col("query")).alias("statement"))
        .agg(
            F.count("*").alias("calls"),
            F.sum("rows").alias("row_count"),
            F.sum("ms").alias("total_ms"),
            F.avg("ms").alias("mean_ms"),
            F.min("ms").alias("min_ms"),
            F.max("ms").alias("max_ms"),
            F.stddev_pop("ms").alias("stddev_ms"),
        )
    )


def _cast_to_decimal(column: str) -> Column:
    return F.col(column).try_cast("decimal(24,2)")


def _divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Divide and round to two decimal places.

    Casting to a wider decimal first removes floating-point error, so that exact halves round up.
    """
    return (
        F.try_divide(dividend, divisor)
        .try_cast("decimal(33,11)")
        .try_cast("decimal(24,2)")
    )


def _query_snippet(length: int) -> Column:
    return F.substring("query", 1, length).alias("query_snippet")


def _rows_per_call() -> Column:
    return trunc_div(F.col("row_count"), F.col("calls"))


def rank_by_mean_time(snapshots: DataFrame, k: int) -> DataFrame:
    """Return each server's top ``k`` statements by mean time, excluding monitoring queries."""
    is_monitoring = F.col("query").contains(STATISTICS_VIEW)
    statements = explode_latest_snapshot(snapshots, "statements").where(~is_monitoring)
    server_total = F.sum("total_exec_time").over(Window.partitionBy("instance"))
    with_share = statements.withColumn(
        "share", _divide_and_round(100 * F.col("total_exec_time"), server_total)
    )
    return rank_per_server(with_share, F.desc_nulls_last("mean_exec_time"), k).select(
        "instance",
        "position",
        _query_snippet(80),
        "calls",
        _cast_to_decimal("mean_exec_time").alias("mean_ms"),
        _cast_to_decimal("total_exec_time").alias("total_ms"),
        F.col("share").alias("pct_total_time"),
        _cast_to_decimal("stddev_exec_time").alias("stddev_ms"),
        _rows_per_call().alias("avg_rows"),
    )


def rank_by_total_time(snapshots: DataFrame, k: int) -> DataFrame:
    """Return each server's top ``k`` statements by total execution time."""
    statements = explode_latest_snapshot(snapshots, "statements")
    return rank_per_server(statements, F.desc_nulls_last("total_exec_time"), k).select(
        "instance",
        "position",
        _query_snippet(100),
        "calls",
        _divide_and_round(F.col("total_exec_time"), F.lit(1000)).alias("total_seconds"),
        *[
            _cast_to_decimal(f"{stat}_exec_time").alias(f"{stat}_ms")
            for stat in ("mean", "min", "max")
        ],
    )


def find_n_plus_one_queries(
    snapshots: DataFrame, calls_above: int, k: int
) -> DataFrame:
    """Return each server's ``k`` most called statements averaging fewer than two rows per call."""
    candidates = explode_latest_snapshot(snapshots, "statements").where(
        (F.col("calls") > calls_above) & (_rows_per_call() <= 1)
    )
    return rank_per_server(candidates, F.desc("calls"), k).select(
        "instance",
        "position",
        _query_snippet(100),
        "calls",
        _rows_per_call().alias("avg_rows_per_call"),
        _cast_to_decimal("mean_exec_time").alias("mean_ms"),
    )
