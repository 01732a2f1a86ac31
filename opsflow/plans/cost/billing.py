"""Reports over the cloud provider's billing export."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsflow.functions.labels import first_value
from opsflow.functions.text import is_full_match, default_if_empty
from opsflow.functions.times import utc_date, week_start
from opsflow.sources import files, schemas

UNALLOCATED = "unallocated"

# Reporting thresholds, as percentages of the monthly budget.
BUDGET_THRESHOLDS_PCT = (80, 100)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_exports(spark: SparkSession, pattern: str) -> DataFrame:
    """Read charges from all export files matching a glob pattern."""
    return spark.read.schema(schemas.BILLING_EXPORT).parquet(
        *files.glob_paths(spark, pattern)
    )


def filter_recent_exports(charges: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return charges exported no earlier than ``days`` days before ``as_of``."""
    return charges.where(F.col("partition_date") >= F.lit(as_of - timedelta(days=days)))


def aggregate_cost_by_label(
    charges: DataFrame, key: str, alias: str, *group_cols: str
) -> DataFrame:
    """Sum cost by label value and ``group_cols``.

    A charge is counted once for each of its label entries that matches ``key``.
    """
    return (
        charges.select("cost", *group_cols, F.inline("labels"))
        .where(F.col("key") == key)
        .groupBy(F.col("value").alias(alias), *group_cols)
        .agg(F.sum("cost").alias("total_cost_eur"))
    )


def _get_owner_label(key: str) -> Column:
    """Return exactly one label value per charge, so that grouped costs sum to the total bill."""
    return default_if_empty(first_value("labels", key), UNALLOCATED).alias(key)


def aggregate_weekly_team_cost(charges: DataFrame) -> DataFrame:
    """Sum cost by team and usage week. Weeks start on Monday."""
    week = week_start(utc_date("usage_start")).alias("week_start")
    return charges.groupBy(week, _get_owner_label("team")).agg(
        F.sum("cost").alias("cost_eur")
    )


def publish_csv(report: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a report as CSV to ``<output_dir>/<name>`` and read it back."""
    path = f"{output_dir}/{name}"
    report.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    reader = report.sparkSession.read.schema(report.schema)
    return reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(path)


def compare_month_over_month(charges: DataFrame) -> DataFrame:
    """Compare monthly cost per team and product with the previous calendar month."""
    month = F.col("invoice_month")
    month_number = F.col("month_number")
    month_number_expr = F.when(
        is_full_match(month, "[0-9]{4}(0[1-9]|1[0-2])"),
        month.substr(1, 4).cast("int") * 12 + month.substr(5, 2).cast("int"),
    )
    lag_window = (
        Window.partitionBy("team", "product").orderBy(month_number).rangeBetween(-1, -1)
    )
    previous_cost = F.col("previous_cost_eur")
    change = (F.col("cost_eur") - previous_cost).cast("double")
    return (
        charges.groupBy(_get_owner_label("team"), _get_owner_label("product"), month)
        .agg(F.sum("cost").alias("cost_eur"), month_number_expr.alias("month_number"))
        .withColumn(
            "previous_cost_eur",
            F.when(month_number.isNotNull(), F.max("cost_eur").over(lag_window)),
        )
        .withColumn(
            "change_pct",
            F.try_divide(100 * change, F.abs(previous_cost).cast("double")),
        )
        .drop("month_number")
    )


def find_budget_threshold_crossings(charges: DataFrame, budget_eur: int) -> DataFrame:
    """Find the first day cumulative spend reached each budget threshold, per project and month."""
    daily_costs = (
        charges.where(F.col("project_id").isNotNull())
        .groupBy("project_id", utc_date("usage_start").alias("day"))
        .agg(F.sum("cost").alias("cost"))
        .withColumn("month_start", F.trunc("day", "month"))
    )
    mtd_spend = F.sum("cost").over(
        Window.partitionBy("project_id", "month_start").orderBy("day")
    )
    crossing_dates = [
        F.min(F.when(F.col("spend") * 100 >= budget_eur * pct, F.col("day"))).alias(
            f"reached_{pct}_on"
        )
        for pct in BUDGET_THRESHOLDS_PCT
    ]
    return (
        daily_costs.withColumn("spend", mtd_spend)
        .groupBy("project_id", "month_start")
        .agg(
            F.sum("cost").cast("decimal(28,6)").alias("total_cost_eur"), *crossing_dates
        )
    )
