"""Audit each namespace's resource usage against the standard team quota."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.logic import lookup_value
from opsflow.functions.numbers import parse_quantity_decimal
from opsflow.functions.times import utc_date
from opsflow.operators.joins import join_on
from opsflow.operators.ticks import explode_interval_bounds
from opsflow.sources.scratch import materialize
from opsflow.sources.tables import filter_objects_by_kind

# Per-team limits: CPU in cores, memory in bytes, and pod count.
TEAM_QUOTA = {
    "requests.cpu": 4,
    "limits.cpu": 8,
    "requests.memory": 8 * 1024**3,
    "limits.memory": 16 * 1024**3,
    "count/pods": 20,
}
_CONTAINER_FIELDS = {
    "requests.cpu": "cpu_request",
    "limits.cpu": "cpu_limit",
    "requests.memory": "memory_request",
    "limits.memory": "memory_limit",
}


def _compute_usage_deltas(objects: DataFrame) -> DataFrame:
    """Compute the net usage change per namespace, resource and timestamp (``at``)."""

    def build_usage_struct(resource: str, amount: Column) -> Column:
        return F.struct(F.lit(resource).alias("resource"), amount.alias("amount"))

    pod_count = F.when(F.coalesce("place", F.lit(0)) == 0, "1")
    usage_structs = [
        build_usage_struct(name, F.col("container")[field])
        for name, field in _CONTAINER_FIELDS.items()
    ]
    # If deleted_at precedes created_at, clamp it so the pod has a zero-length lifetime.
    end_time = F.when(
        F.col("deleted_at").isNotNull(), F.greatest("deleted_at", "created_at")
    )
    amount = F.col("amount")
    return (
        filter_objects_by_kind(objects, "Pod")
        .select("*", F.posexplode_outer("pod.containers").alias("place", "container"))
        .select(
            "*",
            F.inline(
                F.array(*usage_structs, build_usage_struct("count/pods", pod_count))
            ),
        )
        .withColumn("amount", F.coalesce(parse_quantity_decimal(amount), F.lit(0)))
        .select(
            "namespace",
            "resource",
            "amount",
            explode_interval_bounds(F.col("created_at"), end_time),
        )
        .where(F.col("at").isNotNull())
        .groupBy("namespace", "resource", "at")
        .agg(
            F.sum(F.when(F.col("sign") > 0, amount).otherwise(-amount)).alias("change")
        )
    )


def audit_quota(objects: DataFrame) -> DataFrame:
    """Return current usage, peak usage and first quota breach time per namespace and resource.

    The running total is exact and is computed within each day and then across days, so no single
    task has to sort the full history of a large namespace.
    """
    keys = ["namespace", "resource"]
    deltas = materialize(_compute_usage_deltas(objects)).withColumn(
        "day", utc_date("at")
    )
    daily_deltas = deltas.groupBy(*keys, "day").agg(F.sum("change").alias("change"))
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_usage = daily_deltas.select(
        *keys, "day", F.sum("change").over(prior_days_window).alias("opening")
    )
    intraday_total = F.sum("change").over(
        Window.partitionBy(*keys, "day").orderBy("at")
    )
    quota = lookup_value(
        "resource", {name: Decimal(limit) for name, limit in TEAM_QUOTA.items()}
    )
    return (
        join_on(deltas, opening_usage, [*keys, "day"])
        .withColumn("use", F.coalesce("opening", F.lit(0)) + intraday_total)
        .groupBy(*keys)
        .agg(
            quota.cast("double").alias("quota"),
            F.sum("change").cast("double").alias("live_use"),
            F.max("use").cast("double").alias("peak_use"),
            F.min(F.when(F.col("use") > quota, F.col("at"))).alias("first_exceeded_at"),
        )
    )
