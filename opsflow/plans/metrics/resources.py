"""Resource utilization metrics for nodes, containers and caches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.labels import label, series_of
from opsflow.functions.logic import is_true
from opsflow.operators.counters import compute_counter_rates
from opsflow.operators.joins import union_all
from opsflow.operators.series import drop_missing_samples, pivot_metrics

NODE_CPU = "node_cpu_seconds_total"
CONTAINER_CPU = "container_cpu_usage_seconds_total"
CONTAINER_MEMORY = "container_memory_working_set_bytes"
CONTAINER_MEMORY_LIMIT = "container_spec_memory_limit_bytes"
CONTAINER_RESTARTS = "kube_pod_container_status_restarts_total"

HEALTHY_HIT_PCT = 80


def is_container_series() -> Column:
    """Match container-level series, excluding the pod-level totals that would double-count them."""
    return label("container") != ""


def compute_node_utilization(samples: DataFrame, span: timedelta) -> DataFrame:
    """Compute CPU and memory utilization percentages per node and tick."""
    idle_rates = compute_counter_rates(
        samples.where(series_of(NODE_CPU, mode="idle")), span
    )
    memory = pivot_metrics(
        samples,
        {
            "available": "node_memory_MemAvailable_bytes",
            "total": "node_memory_MemTotal_bytes",
        },
    )
    return (
        union_all([idle_rates, memory])
        .groupBy(label("node").alias("node"), "tick")
        .agg(
            (100 - 100 * F.avg("rate")).alias("cpu_pct"),
            F.avg(100 * (1 - F.try_divide("available", "total"))).alias("memory_pct"),
        )
        .dropna(how="all", subset=["cpu_pct", "memory_pct"])
    )


def compute_memory_utilization(samples: DataFrame) -> DataFrame:
    """Return memory usage, limit and their ratio (null if the limit is 0) per container and tick."""
    metrics = {"used_bytes": CONTAINER_MEMORY, "limit_bytes": CONTAINER_MEMORY_LIMIT}
    memory = pivot_metrics(samples.where(is_container_series()), metrics).dropna(
        subset=list(metrics)
    )
    return memory.withColumn("used_share", F.try_divide("used_bytes", "limit_bytes"))


def compute_cache_hit_rates(samples: DataFrame) -> DataFrame:
    """Compute each cache's hit rate since its last restart from the latest hit and miss counts."""
    metrics = {"hits": "cache_hits_total", "misses": "cache_misses_total"}
    latest_values = [
        F.max_by("value", F.when(F.col("metric") == metric, F.col("ts"))).alias(name)
        for name, metric in metrics.items()
    ]
    hit_pct = F.try_divide(100 * F.col("hits"), F.col("hits") + F.col("misses"))
    return (
        drop_missing_samples(samples.where(series_of(*metrics.values())))
        .groupBy(F.col("labels").alias("series"))
        .agg(*latest_values)
        .fillna(0.0, list(metrics))
        .withColumn("hit_pct", F.bround(hit_pct, 1))
        .withColumn("unhealthy", is_true(F.col("hit_pct") < HEALTHY_HIT_PCT))
    )
