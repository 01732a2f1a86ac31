"""Entry points for metrics jobs. Results use a 30-second step unless documented otherwise.

``start`` and ``end`` restrict the output to an inclusive range of ticks. Jobs read only the
samples needed for that range, and the values match those of a full-history run.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.clock import DEFAULT_AS_OF
from opsflow.functions.labels import series_of
from opsflow.operators import counters, series
from opsflow.operators.period import ALL_TIME, Period
from opsflow.operators.series import LOOKBACK
from opsflow.operators.ticks import STEP
from opsflow.plans.metrics import canary, resources, secret_store, services
from opsflow.sources.tables import read_table

FIVE_MINUTES = timedelta(minutes=5)


def _samples(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    return period.of(read_table(spark, data_dir, "metric_samples"), "ts")


def _is_overview_series() -> Column:
    return (
        (series_of(resources.CONTAINER_MEMORY) & resources.is_container_series())
        | series_of(resources.NODE_CPU, mode="idle")
        | (series_of(services.REQUESTS) & services.is_server_error())
        | series_of("pg_stat_activity_count")
    )


def instant_values(
    spark: SparkSession,
    data_dir: str,
    selector: Column | None = None,
    step: timedelta = STEP,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the latest value of each selected series at every tick.

    Defaults to container memory, idle CPU, server errors and database connections.
    """
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(LOOKBACK))
    selected = samples.where(_is_overview_series() if selector is None else selector)
    return period.of(series.instant_values(selected, step=step)).withColumnRenamed(
        "labels", "series"
    )


def counter_rate(
    spark: SparkSession,
    data_dir: str,
    span: timedelta = FIVE_MINUTES,
    step: timedelta = STEP,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute sliding-window increases and rates for all counters, handling resets and gaps."""
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(span))
    rates = counters.compute_counter_rates(
        samples.where(F.col("metric").endswith("_total")), span, step
    )
    return period.of(rates).withColumnRenamed("labels", "series")


def gauge_changes(
    spark: SparkSession,
    data_dir: str,
    metric: str = "dag_run_duration_failed",
    span: timedelta = timedelta(minutes=10),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Count gauge changes in a sliding window; the default metric tracks new batch run failures."""
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(span))
    stats = period.of(
        counters.compute_window_stats(samples.where(series_of(metric)), span)
    )
    return stats.select("metric", F.col("labels").alias("series"), "tick", "changes")


def service_error_ratio(
    spark: SparkSession,
    data_dir: str,
    span: timedelta = timedelta(minutes=2),
    fill_zero: bool = False,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute each service's request rate and server error ratio.

    The ratio is null for a service with no traffic or no error series, unless ``fill_zero`` is set.
    """
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(span))
    traffic = period.of(services.summarize_traffic(samples, span))
    return traffic.fillna(0.0, ["error_ratio"]) if fill_zero else traffic


def service_latency_quantiles(
    spark: SparkSession,
    data_dir: str,
    span: timedelta = FIVE_MINUTES,
    metric: str = services.LATENCY_BUCKETS,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute each service's p95 and p99 latency from its histogram buckets."""
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(span))
    return period.of(services.compute_latency_quantiles(samples, span, metric))


def histogram_latency_alerts(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] | None = None,
    quantile: float = 0.99,
    threshold_ms: float = 500,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Report intervals in which a latency quantile exceeds the threshold.

    All latency histograms are checked by default. ``start`` and ``end`` filter on the interval's
    start time; matching intervals are returned in full, even if they extend past ``end``.
    """
    period = Period(start, end)
    samples = _samples(
        spark, data_dir, period.open_ended().looking_back(FIVE_MINUTES + STEP)
    )
    selector = (
        series_of(*metrics) if metrics else F.col("metric").endswith("_seconds_bucket")
    )
    intervals = services.find_high_latency_intervals(
        samples.where(selector), FIVE_MINUTES, quantile, threshold_ms
    )
    return period.of(intervals, "first_at")


def slo_error_budget(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    span: timedelta = timedelta(days=30),
    budget: float = services.ERROR_BUDGET,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute availability and remaining error budget each hour, per service and overall."""
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(span))
    return period.of(services.compute_error_budget(samples, as_of, span, budget))


def slo_burn_rate(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    span: timedelta = timedelta(hours=1),
    budget: float = services.ERROR_BUDGET,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute the error budget burn rate, per service and overall."""
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(span))
    return period.of(services.burn_rate(samples, as_of, span, budget))


def node_utilization(
    spark: SparkSession,
    data_dir: str,
    span: timedelta = FIVE_MINUTES,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute CPU and memory utilization percentages for each node."""
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(max(span, LOOKBACK)))
    return period.of(resources.compute_node_utilization(samples, span))


def container_memory_pressure(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute each container's memory usage relative to its limit."""
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(LOOKBACK))
    return period.of(resources.compute_memory_utilization(samples)).withColumnRenamed(
        "labels", "series"
    )


def cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cache's hit rate and flag unhealthy caches."""
    return resources.compute_cache_hit_rates(_samples(spark, data_dir))


def secret_store_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Report the secret store's unsealed nodes, leases, tokens, traffic, errors and colour bands."""
    period = Period(start, end)
    samples = _samples(
        spark, data_dir, period.looking_back(max(secret_store.RATE_WINDOW, LOOKBACK))
    )
    return period.of(secret_store.build_overview(samples))


def secret_store_operations(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute the secret store's request rate by operation."""
    period = Period(start, end)
    samples = _samples(spark, data_dir, period.looking_back(secret_store.RATE_WINDOW))
    return period.of(secret_store.compute_rate_by_operation(samples))


def canary_readiness_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate canary analysis runs by pod readiness and flag releases eligible for promotion."""
    objects = read_table(spark, data_dir, "cluster_objects")
    return canary.evaluate_analysis_runs(objects, _samples(spark, data_dir))
