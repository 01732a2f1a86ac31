"""Test the risk models on held-out data, synthetic patterns and insufficient training data."""

import json
import math
from collections import defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from opsflow.plans.risk import forecast, jobs
from opsflow.sources.tables import read_tables
from tests.building import ago
from tests.comparing import assert_same_rows, collect_rows

POLICIES = [(1, "basic", 0, 1000, ["dental"])]
EARLY = date(2026, 1, 1)
LATE = date(2026, 5, 1)
START = date(2026, 6, 17)


def test_rejection_model_auc_meets_coverage_rule_baseline(spark, sample_dir, tmp_path):
    scored = collect_rows(jobs.claim_rejection_model(spark, sample_dir, str(tmp_path)))
    rejected, approved = (
        [p for _, y, p in scored if y is label] for label in (True, False)
    )
    u_statistic = sum((r > a) + (r == a) / 2 for r in rejected for a in approved)
    metrics = json.loads((tmp_path / "rejection_model.json").read_text())
    assert metrics["model_auc"] == pytest.approx(
        u_statistic / len(rejected) / len(approved)
    )
    assert metrics["model_auc"] >= metrics["cover_rule_auc"] - 0.03
    assert all(0 <= probability <= 1 for *_, probability in scored)


def test_holdout_labels_do_not_leak_into_rejection_model(spark, tables):
    training = [(n, 1, EARLY, "dental", 10, "", "approved") for n in range(100)]
    training += [(n, 1, EARLY, "rehab", 10, "", "rejected") for n in range(100, 200)]

    def score_holdout(status):
        holdout = [
            (200, 1, LATE, "dental", 10, "", status),
            (201, 1, LATE, "rehab", 10, "", status),
        ]
        input_dir = tables(triage_claims=training + holdout, member_policies=POLICIES)
        return collect_rows(
            jobs.claim_rejection_model(spark, input_dir),
            "claim_id",
            "reject_probability",
        )

    covered, uncovered = scores = sorted(score_holdout("rejected"))
    assert_same_rows(score_holdout("approved"), scores)
    assert covered[1] < 0.2 and uncovered[1] > 0.8


@pytest.mark.parametrize("verdicts", [[], ["approved"] * 20], ids=["none", "one kind"])
def test_rejection_model_handles_empty_or_single_class_training_data(
    spark, tables, verdicts
):
    claims = [
        (n, 1, EARLY, "dental", 10, None, status) for n, status in enumerate(verdicts)
    ]
    claims += [(99, 2, LATE, "new", -5, None, None)]
    input_dir = tables(triage_claims=claims, member_policies=POLICIES)
    ((_, label, probability),) = collect_rows(
        jobs.claim_rejection_model(spark, input_dir)
    )
    assert label is None and 0 < probability < 1


def test_forecast_outperforms_recent_mean_baseline(spark, sample_dir):
    claims_df, policies_df = read_tables(
        spark, sample_dir, "triage_claims", "member_policies"
    )
    daily_costs_df = forecast.aggregate_daily_costs(claims_df, policies_df)
    recent_mean = defaultdict(float)
    for plan, day, cost, _ in collect_rows(daily_costs_df):
        recent_mean[plan] += float(cost) / 28 if 0 < (START - day).days <= 28 else 0
    rows = collect_rows(jobs.claim_cost_forecast(spark, sample_dir))
    assert len(rows) == 28 * len(recent_mean)
    error = sum(abs(float(actual) - predicted) for _, _, actual, predicted in rows)
    assert error < sum(
        abs(float(actual) - recent_mean[plan]) for plan, _, actual, _ in rows
    )


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark, tables):
    def daily_cost(offset):
        return 0 if (START + timedelta(offset)).weekday() == 6 else 1000 + 2 * offset

    claims = [
        (n, 1, START + timedelta(n), "dental", daily_cost(n)) for n in range(-200, 0)
    ]
    claims += [(n, 1, START + timedelta(n), "dental", 5) for n in range(9)]
    claims += [(500, 2, date(2020, 1, 1), "dental", -3), (501, 3, START, "dental", 3)]
    policies = [*POLICIES, (3, "brand new", 0, 0, None)]
    forecast_df = jobs.claim_cost_forecast(
        spark, tables(triage_claims=claims, member_policies=policies)
    )
    rows = sorted(collect_rows(forecast_df))
    assert [row[0] for row in rows] == ["basic"] * 28 + ["none"] * 28
    assert [row[2] for row in rows] == [5] * 9 + [0] * 47
    assert [row[3] for row in rows] == pytest.approx(
        [*map(daily_cost, range(28)), *[0] * 28], rel=0.01
    )


def generate_baseline_claims(num_members: int) -> list[tuple]:
    rng = Random(4)
    statuses = ["approved", "approved", "approved", "pending", "rejected"]
    return [
        (
            f"m{n}",
            rng.randint(50, 400),
            "",
            rng.choice(statuses),
            ago(days=rng.random() * 700),
        )
        for n in range(num_members)
        for _ in range(rng.randint(4, 12))
    ]


def test_fraud_model_ranks_anomalies_highest_and_ignores_duplicates(spark, tables):
    anomalies = [("huge", 90000, "", "approved", ago(days=30 * n)) for n in range(8)]
    anomalies += [("burst", 100 + n, "", "approved", ago(days=3)) for n in range(12)]
    rows = [
        (n, *row) for n, row in enumerate(generate_baseline_claims(400) + anomalies)
    ]
    invalid_rows = [
        (None, "m1", 1e7),
        (9001, None, 1e7),
        (9002, "m1", -1e7),
        (9003, "m1", None),
    ]

    def score_members(claims):
        scored_df = jobs.fraud_model_training(spark, tables(raw_claims=claims))
        return collect_rows(
            scored_df, "anomaly_score", "member_id", "is_unusual", "main_trait"
        )

    scores = sorted(score_members(rows))
    assert {row[1:3] for row in scores[-2:]} == {("huge", True), ("burst", True)}
    assert {row[1]: row[3] for row in scores}["burst"] == "claims_in_a_day"
    assert sum(row[2] for row in scores) <= 5
    assert_same_rows(score_members(rows + rows[:200] * 3 + invalid_rows), scores)


def test_single_member_with_undated_claim_is_not_anomalous(spark, tables):
    scored_df = jobs.fraud_model_training(spark, tables(raw_claims=[(1, "m", 5)]))
    ((score, is_unusual),) = collect_rows(scored_df, "anomaly_score", "is_unusual")
    assert math.isfinite(score) and not is_unusual


def test_forecast_uses_full_claim_history(table):
    def forecast_weekly_total(*extra_rows):
        rows = [("basic", START - timedelta(days=n), 10, 1) for n in range(1, 500, 2)]
        schema = (
            "plan_type string, claim_date date, actual_eur decimal(28,2), claims bigint"
        )
        forecast_df = forecast.forecast_daily_costs(
            table(schema, [*rows, *extra_rows]), START, 7
        )
        return sum(row[3] for row in collect_rows(forecast_df))

    assert (
        forecast_weekly_total(("basic", START - timedelta(days=400), 5000, 1))
        > 1.1 * forecast_weekly_total()
    )


def test_employer_forecasts_ignore_future_claims_and_roll_up_by_segment(
    spark, tables, tmp_path
):
    def forecast_by_employer(future_amount):
        claims = [
            (n, n % 2, START + timedelta(n), "dental", 10) for n in range(-280, 0)
        ]
        input_dir = tables(
            triage_claims=[*claims, (0, 0, START, "dental", future_amount)],
            enrolments=[(1, 0, 7, date(2020, 1, 1)), (2, 0, 8, date(2020, 1, 1))],
            employers=[(7, "a", "micro"), (8, "b", "micro")],
        )
        rows = collect_rows(
            jobs.claims_cost_by_employer(spark, input_dir, str(tmp_path))
        )
        return {row[0]: row[1:] for row in rows}

    expected_forecast = pytest.approx(140, rel=0.02)
    first_run = forecast_by_employer(9000)
    assert first_run == {
        7: ("micro", 0, 0, 0, 0),
        8: ("micro", 141, 10400, 9000, expected_forecast),
        None: (None, 140, 1400, 0, expected_forecast),
    }
    assert forecast_by_employer(1)[8][-1] == first_run[8][-1]
    segments_df = spark.read.parquet(f"{tmp_path}/claims_cost_by_segment")
    assert dict(collect_rows(segments_df, "segment", "total_eur")) == {
        "micro": 1401,
        None: 1400,
    }
