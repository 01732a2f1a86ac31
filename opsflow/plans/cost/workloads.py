"""Workload resource requests, cost allocation, utilization and rightsizing."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.labels import label, last_value, series_of
from opsflow.functions.logic import is_true
from opsflow.functions.numbers import parse_quantity
from opsflow.functions.text import default_if_empty
from opsflow.functions.times import MICROS_PER_SECOND, instant, seconds_between
from opsflow.operators.counters import growth
from opsflow.operators.joins import salted_join, union_all
from opsflow.operators.ranking import top_k_per_group
from opsflow.operators.series import pair_consecutive_points
from opsflow.plans.cost.billing import UNALLOCATED
from opsflow.plans.metrics.resources import (
    CONTAINER_CPU,
    CONTAINER_MEMORY,
    is_container_series,
)
from opsflow.sources.tables import filter_objects_by_kind

GIB = 1024**3
WORKLOAD_KEYS = ("namespace", "deployment")
OWNER_LABELS = ("team", "env", "product")
MIN_EFFICIENCY = 0.2

# Headroom multipliers, applied to p95 usage for a request and to the baseline for a limit.
REQUEST_HEADROOM = 1.5
LIMIT_HEADROOM = 2.5

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


@dataclass(frozen=True)
class SizingRule:
    """Defines a resource request and limit, each as a multiple of an observed usage percentile."""

    request_percentile: int
    request_factor: float
    limit_percentile: int
    limit_factor: float


PEAK_SIZING_RULE = SizingRule(
    95, REQUEST_HEADROOM, 95, REQUEST_HEADROOM * LIMIT_HEADROOM
)
AUTOSCALING_SIZING_RULE = SizingRule(50, 1.0, 99, LIMIT_HEADROOM)


def _sum_container_requests(field: str) -> Column:
    return F.aggregate(
        F.coalesce(f"pod.containers.{field}", F.array()),
        F.lit(0.0),
        lambda acc, quantity: acc + F.coalesce(parse_quantity(quantity), F.lit(0.0)),
    )


def compute_pod_costs(objects: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compute the cost of each pod's requests over its lifetime between ``start`` and ``end``."""
    active_seconds = seconds_between(
        F.greatest("created_at", instant(start)), F.least("deleted_at", instant(end))
    )
    pods = filter_objects_by_kind(objects, "Pod").where(active_seconds > 0)
    pod_requests = pods.select(
        "uid",
        "namespace",
        "pod.deployment",
        "pod.node",
        *[last_value("labels", key).alias(key) for key in OWNER_LABELS],
        (active_seconds / 3600).alias("hours"),
        _sum_container_requests("cpu_request").alias("cores"),
        (_sum_container_requests("memory_request") / GIB).alias("gib"),
    )
    prices = filter_objects_by_kind(objects, "Node").select(
        F.col("name").alias("node"), "price.*"
    )
    hourly_cost = F.col("cores") * F.col("cpu_hour") + F.col("gib") * F.col("gib_hour")
    return (
        salted_join(pod_requests, prices, ["node"], spread_by="uid", how="left")
        .fillna(0, ["cpu_hour", "gib_hour"])
        .select(
            *WORKLOAD_KEYS,
            *OWNER_LABELS,
            (F.col("hours") * hourly_cost).alias("cost_eur"),
        )
    )


def allocate_costs(costs: DataFrame) -> DataFrame:
    """Aggregate pod count and cost by each dimension. All dimensions sum to the same totals."""
    dimensions = [
        default_if_empty(F.col(d), UNALLOCATED).alias(d)
        for d in (*WORKLOAD_KEYS, *OWNER_LABELS)
    ]
    return (
        costs.unpivot("cost_eur", dimensions, "dimension", "name")
        .groupBy("dimension", "name")
        .agg(F.count("*").alias("pods"), F.sum("cost_eur").alias("cost_eur"))
    )


def observations(samples: DataFrame) -> DataFrame:
    """Return usage observations per series and ``resource``, where usage is ``amount / weight``.

    For CPU, the amount is core-seconds and the weight is the seconds between consecutive samples.
    For memory, the amount is bytes and the weight is 1.
    """
    points = pair_consecutive_points(
        samples.where(series_of(CONTAINER_CPU, CONTAINER_MEMORY))
    )
    is_cpu = series_of(CONTAINER_CPU)
    value = F.col("point.value")
    interval_seconds = (F.col("next.us") - F.col("point.us")) / MICROS_PER_SECOND
    return points.where(~is_cpu | F.col("next").isNotNull()).select(
        "labels",
        F.when(is_cpu, "cpu").otherwise("memory").alias("resource"),
        F.when(is_cpu, growth(value, F.col("next.value")))
        .otherwise(value)
        .alias("amount"),
        F.when(is_cpu, interval_seconds).otherwise(1.0).alias("weight"),
    )


def _join_pod_metadata(series: DataFrame, objects: DataFrame) -> DataFrame:
    keyed_series = series.withColumns(
        {key: label(key) for key in ("namespace", "pod", "container")}
    )
    pods = filter_objects_by_kind(objects, "Pod").select(
        "namespace", "pod.deployment", "pod.containers", F.col("name").alias("pod")
    )
    return keyed_series.drop("labels").join(pods, ["namespace", "pod"])


def compute_efficiency(samples: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute mean CPU and memory usage and the usage-to-request ratios for each workload."""
    mean_usage = (
        observations(samples)
        .groupBy("labels", "resource")
        .agg((F.sum("amount") / F.sum("weight")).alias("use"))
    )
    container_spec = F.get(
        F.filter("containers", lambda c: c["name"] == F.col("container")), 0
    )
    is_cpu = F.col("resource") == "cpu"
    request = F.when(is_cpu, F.col("spec.cpu_request")).otherwise(
        F.col("spec.memory_request")
    )

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)))

    def compute_utilization(condition: Column) -> Column:
        has_request = condition & (F.col("request") > 0)
        return F.try_divide(sum_if(has_request, "use"), sum_if(has_request, "request"))

    lowest_efficiency = F.least("cpu_efficiency", "memory_efficiency")
    return (
        _join_pod_metadata(mean_usage, objects)
        .withColumn("spec", container_spec)
        .where(F.col("spec").isNotNull())
        .withColumn("request", parse_quantity(request))
        .groupBy(*WORKLOAD_KEYS)
        .agg(
            sum_if(is_cpu, "use").alias("cpu_cores"),
            sum_if(~is_cpu, "use").alias("memory_bytes"),
            compute_utilization(is_cpu).alias("cpu_efficiency"),
            compute_utilization(~is_cpu).alias("memory_efficiency"),
        )
        .withColumn("flagged", is_true(lowest_efficiency < MIN_EFFICIENCY))
    )


def recommend_sizes(
    samples: DataFrame, objects: DataFrame, rule: SizingRule
) -> DataFrame:
    """Recommend a request and limit per workload, container and resource.

    Recommendations are based on approximate usage percentiles.
    """
    percentiles = sorted({rule.request_percentile, rule.limit_percentile})
    usage_percentiles = F.percentile_approx(
        F.col("amount") / F.col("weight"),
        [p / 100 for p in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        _join_pod_metadata(observations(samples.where(is_container_series())), objects)
        .groupBy(*WORKLOAD_KEYS, "container", "resource")
        .agg(F.count("*").alias("observations"), usage_percentiles.alias("sketch"))
        .withColumns({f"p{p}": F.col("sketch")[i] for i, p in enumerate(percentiles)})
        .withColumns(
            {
                "recommended_request": F.col(f"p{rule.request_percentile}")
                * rule.request_factor,
                "recommended_limit": F.col(f"p{rule.limit_percentile}")
                * rule.limit_factor,
            }
        )
        .drop("sketch")
    )


def largest(costs: DataFrame, usage: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` workloads for each of cost, CPU usage and memory usage."""
    by_cost = costs.groupBy(*WORKLOAD_KEYS).agg(
        F.lit("cost").alias("ranked_by"), F.sum("cost_eur").alias("amount")
    )
    usage_cols = [
        F.col("cpu_cores").alias("cpu"),
        F.col("memory_bytes").alias("memory"),
    ]
    by_usage = usage.unpivot(list(WORKLOAD_KEYS), usage_cols, "ranked_by", "amount")
    candidates = union_all([by_cost, by_usage]).dropna(subset=["deployment", "amount"])
    order_by = [F.desc("amount"), *map(F.asc_nulls_last, WORKLOAD_KEYS)]
    top_workloads = top_k_per_group(candidates, ["ranked_by"], order_by, k)
    return top_workloads.select("ranked_by", "position", *WORKLOAD_KEYS, "amount")
