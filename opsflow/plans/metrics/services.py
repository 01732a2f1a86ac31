"""Traffic, error, latency and error budget metrics for HTTP services."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.labels import label, series_of, drop_label
from opsflow.functions.numbers import band
from opsflow.functions.text import is_full_match
from opsflow.operators.counters import compute_counter_rates
from opsflow.operators.episodes import with_active_since
from opsflow.operators.series import histogram_quantiles
from opsflow.operators.tasks import spread, estimate_task_count

REQUESTS = "http_request_total"
LATENCY_BUCKETS = "http_request_duration_seconds_bucket"

# Fraction of requests allowed to fail under a 99.9% SLO.
ERROR_BUDGET = 0.001

# Lower bounds of the colour bands. Below the first, availability is red and burn rate is green.
AVAILABILITY_BANDS = {0.995: "yellow", 0.999: "green"}
BURN_RATE_BANDS = {1: "yellow", 14.4: "red"}

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def is_server_error() -> Column:
    """Match series that count responses with a 5xx status."""
    return label("status").startswith("5") & (F.length(label("status")) == 3)


def _aggregate_by_service(rates: DataFrame, value_col: str) -> DataFrame:
    """Sum ``value_col`` into ``requests`` and ``errors`` per service and tick.

    ``errors`` is null, not 0, when there is no error series.
    """
    return rates.groupBy(label("service").alias("service"), "tick").agg(
        F.sum(value_col).alias("requests"),
        F.sum(F.when(is_server_error(), F.col(value_col))).alias("errors"),
    )


def _compute_error_ratios(rates: DataFrame, value_col: str) -> DataFrame:
    """Compute the error ``ratio`` per service and tick, dropping rows where it is undefined.

    Rows with a null service hold the rollup across all services.
    """
    return (
        _aggregate_by_service(rates, value_col)
        .groupingSets([["service", "tick"], ["tick"]], "service", "tick")
        .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        .where(F.col("errors").isNotNull() & (F.col("requests") > 0))
        .withColumn("ratio", F.try_divide("errors", "requests"))
    )


def summarize_traffic(samples: DataFrame, span: timedelta) -> DataFrame:
    """Compute requests per second and the server error ratio for each service and tick."""
    rates = compute_counter_rates(samples.where(series_of(REQUESTS)), span)
    return _aggregate_by_service(rates, "rate").select(
        "service",
        "tick",
        F.col("requests").alias("request_rate"),
        F.try_divide("errors", "requests").alias("error_ratio"),
    )


def _compute_quantiles_ms(
    rates: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    tolerance: float = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Compute quantiles in milliseconds per key and tick from bucket rates (bounds in seconds)."""
    le = F.col("le")
    upper_bound = F.when(le == "+Inf", float("inf")).when(
        is_full_match(le, _NUMBER_PATTERN), le.cast("double")
    )
    buckets = (
        rates.withColumn("le", label("le"))
        .transform(spread, tasks, *keys, "tick")
        .groupBy(*keys, "tick", upper_bound.alias("bound"))
        .agg(F.sum("rate").alias("total"))
        .where(F.col("bound").isNotNull())
    )
    latencies_s = histogram_quantiles(buckets, [*keys, "tick"], quantiles, tolerance)
    return latencies_s.withColumns({name: F.col(name) * 1000 for name in quantiles})


def compute_latency_quantiles(
    samples: DataFrame, span: timedelta, metric: str = LATENCY_BUCKETS
) -> DataFrame:
    """Compute p95 and p99 latency in milliseconds per service and tick."""
    buckets = samples.where(series_of(metric))
    num_tasks = estimate_task_count(buckets)
    rates = compute_counter_rates(buckets, span, tasks=num_tasks).withColumn(
        "service", label("service")
    )
    return _compute_quantiles_ms(
        rates, ["service"], {"p95_ms": 0.95, "p99_ms": 0.99}, tasks=num_tasks
    )


def find_high_latency_intervals(
    buckets: DataFrame, span: timedelta, quantile: float, threshold_ms: float
) -> DataFrame:
    """Find intervals of consecutive ticks in which a histogram's quantile exceeds the threshold.

    A histogram is identified by its metric and labels, excluding ``le``. Two small tolerances stop
    floating-point error from affecting the comparison when a quantile lies on a bucket boundary.
    """
    histogram_keys = ["metric", "series"]
    num_tasks = estimate_task_count(buckets)
    rates = compute_counter_rates(buckets, span, tasks=num_tasks).withColumn(
        "series", drop_label("le")
    )
    latencies = _compute_quantiles_ms(
        rates, histogram_keys, {"ms": quantile}, tolerance=1e-9, tasks=num_tasks
    )
    breaches = latencies.where(F.col("ms") > threshold_ms + 1e-6)
    max_latency = F.max("ms").alias(f"worst_p{100 * quantile:g}_ms".replace(".", "_"))
    return (
        with_active_since(spread(breaches, num_tasks, *histogram_keys), histogram_keys)
        .groupBy(*histogram_keys, F.col("active_since").alias("first_at"))
        .agg(F.max("tick").alias("last_at"), max_latency)
    )


def compute_error_budget(
    samples: DataFrame, as_of: datetime, span: timedelta, budget: float
) -> DataFrame:
    """Compute availability over ``span`` and the remaining error budget in minutes, each hour."""
    increases = compute_counter_rates(
        samples.where(series_of(REQUESTS)), span, timedelta(hours=1), as_of
    )
    availability = 1 - F.col("ratio")
    return _compute_error_ratios(increases, "increase").select(
        "service",
        "tick",
        "requests",
        "errors",
        availability.alias("availability"),
        ((budget - F.col("ratio")) * (span / timedelta(minutes=1))).alias(
            "budget_minutes"
        ),
        band(availability, "red", AVAILABILITY_BANDS).alias("band"),
    )


def burn_rate(
    samples: DataFrame, as_of: datetime, span: timedelta, budget: float
) -> DataFrame:
    """Compute the burn rate: the error ratio over ``span`` divided by the error budget."""
    rates = compute_counter_rates(samples.where(series_of(REQUESTS)), span, until=as_of)
    burn_rate_col = F.col("ratio") / budget
    return _compute_error_ratios(rates, "rate").select(
        "service",
        "tick",
        burn_rate_col.alias("burn_rate"),
        band(burn_rate_col, "green", BURN_RATE_BANDS).alias("band"),
    )
