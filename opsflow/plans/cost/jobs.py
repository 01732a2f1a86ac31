"""Entry points for cloud cost reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.clock import DEFAULT_AS_OF, to_utc
from opsflow.plans.cost import billing, workloads
from opsflow.sources.scratch import resolve_output_dir
from opsflow.sources.tables import read_table, read_tables

EXPORT_PATTERN = "billing_export*.parquet"


def _read_charges(
    spark: SparkSession, data_dir: str, pattern: str = EXPORT_PATTERN
) -> DataFrame:
    return billing.read_exports(spark, f"{data_dir}/{pattern}")


def _load_pod_costs(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int
) -> DataFrame:
    objects = read_table(spark, data_dir, "cluster_objects")
    return workloads.compute_pod_costs(objects, as_of - timedelta(days=days), as_of)


def cost_by_namespace(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
    pattern: str = EXPORT_PATTERN,
) -> DataFrame:
    """Sum recent cloud cost by namespace label, highest first."""
    charges = billing.filter_recent_exports(
        _read_charges(spark, data_dir, pattern), to_utc(as_of).date(), days
    )
    costs = billing.aggregate_cost_by_label(charges, "k8s-namespace", "namespace")
    return costs.orderBy(F.desc("total_cost_eur"))


def cost_by_team_month(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
    pattern: str = EXPORT_PATTERN,
) -> DataFrame:
    """Sum recent cloud cost by team label and invoice month, in descending month and cost order."""
    charges = billing.filter_recent_exports(
        _read_charges(spark, data_dir, pattern), to_utc(as_of).date(), days
    )
    costs = billing.aggregate_cost_by_label(charges, "team", "team", "invoice_month")
    return costs.orderBy(F.desc("invoice_month"), F.desc("total_cost_eur"))


def weekly_showback_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each team's weekly cloud cost as CSV, overwriting the previous export."""
    report = billing.aggregate_weekly_team_cost(_read_charges(spark, data_dir))
    return billing.publish_csv(
        report, resolve_output_dir(spark, output_dir), "weekly_showback"
    )


def cost_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cloud cost per team and product with the previous month."""
    return billing.compare_month_over_month(_read_charges(spark, data_dir))


def budget_crossings(
    spark: SparkSession, data_dir: str, budget_eur: int = 200
) -> DataFrame:
    """Find the days on which each project reached 80% and 100% of its monthly budget."""
    return billing.find_budget_threshold_crossings(
        _read_charges(spark, data_dir), budget_eur
    )


def cost_allocation(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Allocate the cost of requested CPU and memory by namespace, deployment and owner labels."""
    return workloads.allocate_costs(_load_pod_costs(spark, data_dir, as_of, days))


def workload_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare resource usage with requests and flag overprovisioned workloads."""
    return workloads.compute_efficiency(
        *read_tables(spark, data_dir, "metric_samples", "cluster_objects")
    )


def rightsizing_approx(
    spark: SparkSession,
    data_dir: str,
    rule: workloads.SizingRule = workloads.PEAK_SIZING_RULE,
) -> DataFrame:
    """Recommend container requests and limits from approximate usage percentiles (default: p95)."""
    samples, objects = read_tables(spark, data_dir, "metric_samples", "cluster_objects")
    return workloads.recommend_sizes(samples, objects, rule)


def rightsizing_for_autoscaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend requests at median usage and limits above p99 for horizontally scaled workloads."""
    return rightsizing_approx(spark, data_dir, workloads.AUTOSCALING_SIZING_RULE)


def top_workloads(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 7,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` workloads for each of cost, CPU usage and memory usage."""
    costs = _load_pod_costs(spark, data_dir, as_of, days)
    return workloads.largest(costs, workload_efficiency(spark, data_dir), k)
