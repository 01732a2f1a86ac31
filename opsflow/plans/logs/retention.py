"""Retention policies for each class of telemetry data."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import any_of, first_matching_key, lookup_value
from opsflow.functions.times import instant
from opsflow.namespaces import SECURITY_NAMESPACE
from opsflow.operators.joins import union_all

TABLES = ("metric_samples", "pod_logs", "security_events")

# Retention period in days, by data class.
RETENTION_DAYS = {
    "metrics": 7,
    "application_logs": 30,
    "security_logs": 90,
    "security_events": 90,
}


def _get_retention_classes(table: str) -> dict[str, Column]:
    """Map each of a table's retention classes to the predicate that selects its rows."""
    is_security = F.col("namespace") == SECURITY_NAMESPACE
    return {
        "metric_samples": {"metrics": F.lit(True)},
        "pod_logs": {"application_logs": ~is_security, "security_logs": is_security},
        "security_events": {"security_events": F.lit(True)},
    }[table]


def apply_retention(
    df: DataFrame, table: str, as_of: datetime, retention_days: Mapping[str, int]
) -> DataFrame:
    """Return the rows that are still within the retention period for their data class."""
    return df.where(
        any_of(
            in_class
            & (F.col("ts") >= instant(as_of - timedelta(days=retention_days[name])))
            for name, in_class in _get_retention_classes(table).items()
        )
    )


def build_retention_report(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    retention_days: Mapping[str, int],
) -> DataFrame:
    """Count retained and dropped rows per data class from the tables before and after retention."""

    def classify_rows(table: str) -> Column:
        return first_matching_key(_get_retention_classes(table)).alias("data_class")

    spark = next(iter(before.values())).sparkSession
    all_classes = spark.range(1).select(
        F.explode(F.lit(list(retention_days))).alias("data_class")
    )
    input_dfs = [
        df.select(classify_rows(t), F.lit(1).alias("input")) for t, df in before.items()
    ]
    retained_dfs = [
        df.select(classify_rows(t), F.col("ts").alias("kept"))
        for t, df in after.items()
    ]
    return (
        union_all([all_classes, *input_dfs, *retained_dfs])
        .groupBy("data_class")
        .agg(
            lookup_value("data_class", retention_days).alias("retention_days"),
            F.count("kept").alias("rows_kept"),
            (F.count("input") - F.count("kept")).alias("rows_dropped"),
            F.min("kept").alias("oldest_kept"),
        )
    )
