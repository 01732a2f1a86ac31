"""Employer costs and plan loss ratios computed from claims and coverage periods."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.operators.joins import salted_join, union_all
from opsflow.operators.ranking import greatest_per_key
from opsflow.plans.risk import forecast
from opsflow.plans.risk.forecast import NO_PLAN


def _to_eur_amount(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")


def aggregate_daily_employer_costs(
    claims: DataFrame, enrolments: DataFrame
) -> DataFrame:
    """Count and sum positive claim amounts by date and the employer covering the member that day.

    Overlapping enrolments are resolved by latest start date, then highest enrolment ID. Claims are
    pre-aggregated by member and day, so even a pooled account adds just one row per day to the join.
    """
    daily_totals = (
        claims.where(F.col("amount_eur") > 0)
        .groupBy("member_id", "claim_date")
        .agg(F.count("*").alias("claims"), F.sum("amount_eur").alias("actual_eur"))
    )
    enrolment = F.struct("start_date", "enrolment_id", "employer_id")
    coverage_periods = enrolments.groupBy(
        F.col("member_id").alias("insured"), "start_date", "end_date"
    )
    claim_date = F.col("claim_date")
    join_condition = claim_date.between(
        F.col("start_date"), F.coalesce("end_date", claim_date)
    )
    join_condition &= F.col("insured") == F.col("member_id")
    return (
        daily_totals.join(
            coverage_periods.agg(F.max(enrolment).alias("term")), join_condition, "left"
        )
        .select(*daily_totals.columns, "term")
        .transform(greatest_per_key, ["member_id", "claim_date"], ["term"])
        .groupBy("term.employer_id", "claim_date")
        .agg(F.sum("claims").alias("claims"), F.sum("actual_eur").alias("actual_eur"))
    )


def forecast_employer_costs(
    daily_costs: DataFrame, employers: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Compute each employer's actual and forecast cost for ``horizon_days`` from ``start``.

    The result also includes the employer's claim count and total cost across all dates.
    """
    daily_forecast, shares = forecast.fit(
        daily_costs, "employer_id", start, horizon_days
    )
    in_horizon = F.col("claim_date").between(
        start, start + timedelta(days=horizon_days - 1)
    )
    forecast_cost = F.coalesce(F.max("share") * float(daily_forecast.sum()), F.lit(0.0))
    return (
        union_all([daily_costs, shares, employers])
        .groupBy("employer_id")
        .agg(
            F.max("segment").alias("segment"),
            F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
            _to_eur_amount(F.sum("actual_eur")).alias("total_eur"),
            _to_eur_amount(F.sum(F.when(in_horizon, F.col("actual_eur")))).alias(
                "actual_eur"
            ),
            forecast_cost.alias("forecast_eur"),
        )
    )


def aggregate_by_segment(employer_forecasts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`forecast_employer_costs` by segment."""
    return employer_forecasts.groupBy("segment").agg(
        F.sum("claims").alias("claims"),
        *[
            _to_eur_amount(F.sum(name)).alias(name)
            for name in ("total_eur", "actual_eur")
        ],
        F.sum("forecast_eur").alias("forecast_eur"),
    )


def compute_loss_ratios(
    claims: DataFrame,
    policies: DataFrame,
    enrolments: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Compute the loss ratio (paid claims / earned premiums) per plan and ``month``.

    Monthly premiums are prorated by days covered. Rows with a null month hold each plan's totals.
    """
    month = F.col("month")
    coverage_start = F.col("since")
    coverage_end = F.col("until")
    covered_days = (
        F.datediff(
            F.least(coverage_end, F.last_day(month)), F.greatest(coverage_start, month)
        )
        + 1
    )
    premium = F.greatest(F.col("monthly_premium_eur").cast("double"), F.lit(0.0))
    earned_premiums = (
        enrolments.withColumn("since", F.greatest("start_date", F.lit(start)))
        .withColumn("until", F.least("end_date", F.lit(end)))
        .where(coverage_start <= coverage_end)
        .transform(_with_plan, policies, "enrolment_id")
        .withColumn("month", F.explode(_month_sequence(coverage_start, coverage_end)))
        .select(
            "plan_type",
            month,
            (premium * covered_days / F.day(F.last_day(month))).alias("earned"),
        )
    )
    is_paid = (F.col("status") == "approved") & (F.col("amount_eur") > 0)
    paid_claims = (
        claims.where(is_paid & F.col("claim_date").between(start, end))
        .transform(_with_plan, policies, "claim_id")
        .select(
            "plan_type", F.trunc("claim_date", "month").alias("month"), "amount_eur"
        )
    )
    return (
        union_all([earned_premiums, paid_claims])
        .groupingSets([["plan_type", "month"], ["plan_type"]], "plan_type", "month")
        .agg(
            F.count("amount_eur").alias("paid_claims"),
            _to_eur_amount(F.sum("amount_eur")).alias("paid_eur"),
            F.coalesce(F.sum("earned"), F.lit(0.0)).alias("earned_eur"),
        )
        .withColumn("loss_ratio", F.try_divide("paid_eur", "earned_eur"))
    )


def _month_sequence(start: Column, end: Column) -> Column:
    start_month = F.trunc(start, "month")
    max_offset = F.months_between(F.trunc(end, "month"), start_month).cast("int")
    return F.transform(
        F.sequence(F.lit(0), max_offset),
        lambda offset: F.add_months(start_month, offset),
    )


def _with_plan(rows: DataFrame, policies: DataFrame, row_id: str) -> DataFrame:
    plans = policies.select("member_id", "plan_type")
    return salted_join(rows, plans, ["member_id"], row_id, "left").fillna(
        NO_PLAN, ["plan_type"]
    )
