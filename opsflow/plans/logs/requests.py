"""Throughput, error rate and latency metrics computed from request logs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions import json
from opsflow.functions.logic import is_true
from opsflow.functions.times import seconds_between, utc_date
from opsflow.operators.joins import join_on
from opsflow.operators.percentiles import exact_percentiles
from opsflow.sources.scratch import materialize

# Pass/fail thresholds for load tests.
LOAD_TEST_P95_MS = 30000
LOAD_TEST_ERROR_RATE = 0.05

# Pass/fail thresholds for canary releases.
CANARY_SUCCESS_RATE = 0.99
CANARY_P99_MS = 500

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def read_requests(logs: DataFrame) -> DataFrame:
    """Parse request records from log lines that are JSON objects with a numeric status."""
    fields = {
        **{name: json.number_at("doc", name) for name in ("status", "duration_ms")},
        **{name: json.string_at("doc", name) for name in ("method", "path", "release")},
    }
    parsed = json.parse_json_objects(logs, "line", "status").withColumns(fields)
    return parsed.where(F.col("status").isNotNull()).select(
        "ts", "namespace", "app", *fields
    )


def _compute_request_stats(
    requests: DataFrame,
    keys: Sequence[str],
    is_failure: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``requests``, ``failures``, ``duration_s`` and exact latency percentiles per key.

    All statistics share one materialized histogram, so the logs are read and parsed only once.
    """
    histogram = materialize(
        requests.groupBy(*keys, "duration_ms").agg(
            F.count("*").alias("requests"),
            F.count_if(is_failure).alias("failures"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
        seconds_between(F.min("first_at"), F.max("last_at")).alias("duration_s"),
    )
    percentiles = exact_percentiles(
        histogram, keys, "duration_ms", "requests", quantiles
    )
    return join_on(totals, percentiles, keys, "left")


def summarize_load_test(requests: DataFrame) -> DataFrame:
    """Compute throughput, error rate, p95/p99 latency and a pass/fail result per application.

    GET requests fail on any status other than 200; other requests fail on 400 or above.
    """
    status = F.col("status")
    is_failure = F.when(F.col("method") == "GET", status != 200).otherwise(
        status >= 400
    )
    error_rate = F.col("failures") / F.col("requests")
    passed = (F.col("p95_ms") < LOAD_TEST_P95_MS) & (error_rate < LOAD_TEST_ERROR_RATE)
    keys = ["namespace", "app"]
    return _compute_request_stats(
        requests, keys, is_failure, {"p95_ms": 0.95, "p99_ms": 0.99}
    ).select(
        *keys,
        "requests",
        "duration_s",
        F.try_divide("requests", "duration_s").alias("requests_per_s"),
        error_rate.alias("error_rate"),
        "p95_ms",
        "p99_ms",
        is_true(passed).alias("passed"),
    )


def evaluate_release_gate(requests: DataFrame) -> DataFrame:
    """Check each release's success rate and p99 latency against the canary thresholds."""
    release_requests = requests.where(F.col("release").isNotNull())
    success_rate = (F.col("requests") - F.col("failures")) / F.col("requests")
    passed = (success_rate >= CANARY_SUCCESS_RATE) & (F.col("p99_ms") <= CANARY_P99_MS)
    keys = ["namespace", "app", "release"]
    return _compute_request_stats(
        release_requests, keys, F.col("status") >= 500, {"p99_ms": 0.99}
    ).select(
        *keys,
        "requests",
        success_rate.alias("success_rate"),
        "p99_ms",
        is_true(passed).alias("passed"),
    )


def evaluate_latency_slo(
    requests: DataFrame, path: str, threshold_ms: float, target: float
) -> DataFrame:
    """Evaluate the latency SLO for ``path`` per application.

    The SLO is met when the fraction of requests under ``threshold_ms`` is at least ``target``.
    """
    return (
        requests.where((F.col("path") == path) & F.col("duration_ms").isNotNull())
        .groupBy("namespace", "app")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("duration_ms") < threshold_ms).alias("fast_requests"),
        )
        .withColumn("fast_share", F.col("fast_requests") / F.col("requests"))
        .withColumn("slo_met", F.col("fast_share") >= target)
    )


def estimate_daily_latency(requests: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles per namespace using mergeable sketches.

    Rows with a null namespace hold the rollup across all namespaces.
    """
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = F.percentile_approx(
        "duration_ms", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        requests.where(F.col("duration_ms").isNotNull())
        .withColumn("log_date", utc_date("ts"))
        .groupingSets(
            [["namespace", "log_date"], ["log_date"]], "namespace", "log_date"
        )
        .agg(F.count("*").alias("requests"), percentiles.alias("percentiles"))
        .withColumns(
            {name: F.col("percentiles")[i] for i, name in enumerate(quantiles)}
        )
        .drop("percentiles")
    )
