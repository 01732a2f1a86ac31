"""Entry points for log analysis and retention."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from opsflow.clock import DEFAULT_AS_OF
from opsflow.operators.period import Period
from opsflow.plans.logs import rates, requests, retention, search
from opsflow.sources.scratch import resolve_output_dir
from opsflow.sources.tables import read_table, replace_table


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pod_logs")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.read_requests(_read_logs(spark, data_dir))


def log_line_search(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, search.LineSearch] = search.INCIDENT_LINE_SEARCHES,
) -> DataFrame:
    """Search raw log lines by label and text. Defaults to errors and backend activity."""
    return search.search_lines(_read_logs(spark, data_dir), searches)


def json_log_search(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, search.FieldSearch] = search.INCIDENT_FIELD_SEARCHES,
) -> DataFrame:
    """Search JSON log lines by field. Defaults to server errors and secret store access."""
    return search.search_fields(_read_logs(spark, data_dir), searches)


def log_timeline(
    spark: SparkSession,
    data_dir: str,
    labels: Mapping[str, str] = search.BACKEND_LABELS,
    start: datetime = DEFAULT_AS_OF - timedelta(hours=2),
    end: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Reconstruct a readable timeline of an incident from JSON log lines."""
    return search.build_timeline(_read_logs(spark, data_dir), labels, start, end)


def log_error_rate(
    spark: SparkSession,
    data_dir: str,
    mark: str = rates.ERROR_MARKER,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute each pod's error lines per second over a five-minute sliding window."""
    period = Period(start, end)
    logs = period.looking_back(rates.ERROR_WINDOWS.span).of(
        _read_logs(spark, data_dir), "ts"
    )
    return period.of(rates.with_rate(rates.count_error_lines(logs, mark)))


def log_volume_hourly(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Count log lines per pod and hour to identify noisy pods."""
    period = Period(start, end)
    logs = period.looking_back(timedelta(hours=1)).of(_read_logs(spark, data_dir), "ts")
    return period.of(rates.compute_hourly_volume(logs), "hour_end")


def request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each application's requests as a load test report with a pass/fail result."""
    return requests.summarize_load_test(_read_requests(spark, data_dir))


def latency_slo(
    spark: SparkSession,
    data_dir: str,
    path: str = "/claims",
    threshold_ms: float = 500.0,
    target: float = 0.999,
) -> DataFrame:
    """Evaluate each application's latency SLO for requests to ``path``."""
    return requests.evaluate_latency_slo(
        _read_requests(spark, data_dir), path, threshold_ms, target
    )


def canary_http_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate each release on the success rate and latency of its own traffic."""
    return requests.evaluate_release_gate(_read_requests(spark, data_dir))


def request_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per namespace and for the whole platform."""
    return requests.estimate_daily_latency(_read_requests(spark, data_dir))


def telemetry_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write the metrics, logs and security events still within retention, and report row counts.

    ``days`` overrides the retention period per class. The input tables are not modified.
    """
    days = {**retention.RETENTION_DAYS, **(days or {})}
    if len(days) != len(retention.RETENTION_DAYS):
        raise ValueError(f"the classes are {', '.join(retention.RETENTION_DAYS)}")
    root = resolve_output_dir(spark, output_dir)
    source_tables = {
        table: read_table(spark, data_dir, table) for table in retention.TABLES
    }
    retained_tables = {
        name: replace_table(
            retention.apply_retention(df, name, as_of, days), root, f"retained_{name}"
        )
        for name, df in source_tables.items()
    }
    return retention.build_retention_report(source_tables, retained_tables, days)
