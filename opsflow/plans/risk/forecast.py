"""Forecast claims cost several weeks ahead, per plan or employer.

A forecast is the expected daily total multiplied by the group's share. Totals follow a single trend
with weekly seasonality. Shares are based mostly on claim counts, since a few large claims are a
poor predictor. Both are fitted on the full history with exponential decay weights, and shrunk
towards the mean where data is sparse, so the same model works at any data volume.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.plans.triage.context import with_policy

NO_PLAN = "none"
HALF_LIFE_DAYS = 91

# Prior strengths: the sample size that moves an estimate halfway from its prior (no trend, no
# seasonality and the average claim cost, respectively).
_TREND_PRIOR_DAYS = 40
_SEASONALITY_PRIOR_DAYS = 7
_COST_PRIOR_CLAIMS = 500

# A daily total is a spike if it exceeds this multiple of the 90th percentile of positive totals.
_SPIKE_FACTOR = 4


def aggregate_daily_costs(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Sum and count positive claim amounts for each plan and date that has claims."""
    plan = F.coalesce("plan_type", F.lit(NO_PLAN)).alias("plan_type")
    return (
        with_policy(claims, policies)
        .groupBy(plan, "claim_date")
        .agg(
            F.sum(F.greatest("amount_eur", F.lit(0)))
            .cast("decimal(28,2)")
            .alias("actual_eur"),
            F.count_if(F.col("amount_eur") > 0).alias("claims"),
        )
    )


def predict_daily_totals(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast daily totals as a ridge regression trend multiplied by weekly seasonality.

    The two components are fitted alternately. A single spike could distort the trend, so spikes
    are capped and their excess is spread evenly across days.
    """
    t_past = np.arange(-len(history), 0)
    t_future = np.arange(horizon)
    weights = 0.5 ** (-t_past / HALF_LIFE_DAYS)
    spike_cap = (
        _SPIKE_FACTOR * np.quantile(history[history > 0], 0.9) if history.any() else 0
    )
    mean_excess = np.average(np.maximum(history - spike_cap, 0), weights=weights)
    history = np.minimum(history, spike_cap)
    t_mean = np.average(t_past, weights=weights)
    credibility = len(t_past) / (len(t_past) + _SEASONALITY_PRIOR_DAYS)
    level = np.average(history, weights=weights)
    slope = 0.0
    for _ in range(5):
        trend = np.maximum(level + slope * (t_past - t_mean), 0)
        observed, expected = (
            np.bincount(t_past % 7, weights * series, 7) for series in (history, trend)
        )
        seasonality = (
            np.divide(observed, expected, out=np.ones(7), where=expected > 0)
            ** credibility
        )
        design = seasonality[t_past % 7] * np.array(
            [np.ones(len(t_past)), t_past - t_mean]
        )
        gram_matrix = design * weights @ design.T + np.diag(
            [1e-9, _TREND_PRIOR_DAYS**3 / 12]
        )
        level, slope = np.linalg.solve(gram_matrix, design * weights @ history)
    return (
        np.maximum(level + slope * (t_future - t_mean), 0) * seasonality[t_future % 7]
        + mean_excess
    )


def fit(
    daily_costs: DataFrame, group_col: str, start: date, horizon: int
) -> tuple[np.ndarray, DataFrame]:
    """Fit on ``claims`` and ``actual_eur`` per group and ``claim_date`` before ``start``.

    Returns the forecast daily totals from ``start`` and the ``share`` of each group in the history.
    """
    age_days = F.datediff(F.lit(start), "claim_date")
    history = daily_costs.where(age_days > 0)
    # Only two totals per day with nonzero cost are collected to the driver. The time series starts
    # on the earliest such day.
    daily_totals = (
        history.where("claims > 0")
        .groupBy(age_days)
        .agg(F.sum("claims"), F.sum("actual_eur"))
        .collect()
    )
    counts, costs = np.zeros((2, max((row[0] for row in daily_totals), default=1)))
    for days_ago, claim_count, cost in daily_totals:
        counts[-days_ago], costs[-days_ago] = claim_count, cost
    weights = 0.5 ** (np.arange(len(counts), 0, -1) / HALF_LIFE_DAYS)
    total_claims, total_cost = (
        max(float(weights @ series), 1e-12) for series in (counts, costs)
    )

    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    claim_count = F.sum(weight * F.col("claims"))
    cost = F.sum(weight * F.col("actual_eur"))
    credibility = claim_count / (claim_count + _COST_PRIOR_CLAIMS)
    share = (
        credibility * cost / total_cost + (1 - credibility) * claim_count / total_claims
    )
    return predict_daily_totals(costs, horizon), history.groupBy(group_col).agg(
        share.alias("share")
    )


def forecast_daily_costs(
    daily_costs: DataFrame, start: date, horizon: int
) -> DataFrame:
    """Return ``actual_eur`` and ``forecast_eur`` per plan for ``horizon`` days from ``start``."""
    forecast_totals, plan_shares = fit(daily_costs, "plan_type", start, horizon)
    dates = F.sequence(F.lit(start), F.lit(start + timedelta(days=horizon - 1)))
    forecast_cost = (
        F.col("share") * F.lit(forecast_totals)[F.datediff("claim_date", F.lit(start))]
    )
    return (
        plan_shares.withColumn("claim_date", F.explode(dates))
        .join(daily_costs, ["plan_type", "claim_date"], "left")
        .fillna(0, ["actual_eur"])
        .select(
            "plan_type", "claim_date", "actual_eur", forecast_cost.alias("forecast_eur")
        )
    )
