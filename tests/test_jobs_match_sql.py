"""Check that each job with a reference SQL query returns the same rows as that query."""

from math import ceil, floor

import pytest

from opsflow.cli import discover_commands
from opsflow.plain_sql import statement, list_statement_names
from opsflow.plans.cost.jobs import rightsizing_approx, rightsizing_for_autoscaling
from opsflow.plans.logs.jobs import request_latency_approx
from tests.comparing import assert_matches_sql, collect_rows, run_sql

JOBS = discover_commands()
NON_NULL_ONLY_COLUMNS = {
    "alert_measurements": ["summary"],
    "alert_notifications": ["summary"],
    "claims_cost_by_employer": ["forecast_eur"],
    "detect_threats": ["message"],
}

# Sort keys for jobs with ordered output.
SORT_COLUMNS_BY_JOB = {
    "recent_pending_claims": ["created_at"],
    "pending_triage_queue": ["claim_id"],
    "decision_report": ["created_at", "triage_id"],
    "low_confidence_audit": ["created_at", "triage_id"],
    "cost_by_namespace": ["total_cost_eur"],
    "cost_by_team_month": ["invoice_month", "total_cost_eur"],
}


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name in list_statement_names()]
)
def test_job_output_matches_sql(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(
        result_df, statement(name), data_dir, NON_NULL_ONLY_COLUMNS.get(name, ())
    )


@pytest.mark.parametrize("name", SORT_COLUMNS_BY_JOB)
def test_job_sort_order_matches_sql(spark, odd_dir, name):
    actual = JOBS[name](spark, odd_dir).toArrow()
    expected = run_sql(statement(name), odd_dir)
    assert collect_rows(actual.select(SORT_COLUMNS_BY_JOB[name])) == collect_rows(
        expected.select(SORT_COLUMNS_BY_JOB[name])
    )


def is_within_rank_error(
    value: float, sorted_values: list[float], quantile: float, rank_error: float
) -> bool:
    n = len(sorted_values)
    ranks = floor((quantile - rank_error) * n), ceil((quantile + rank_error) * n + 1)
    lower, upper = (sorted_values[min(max(rank, 1), n) - 1] for rank in ranks)
    return lower - 1e-9 * abs(lower) <= value <= upper + 1e-9 * abs(upper)


def test_approximate_latencies_are_within_rank_error(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(statement("daily_durations"), data_dir))
    }
    rows = collect_rows(request_latency_approx(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(v) for key, v in exact.items()
    }
    for namespace, day, _, *values in rows:
        assert values == sorted(values)
        for value, quantile in zip(values, (0.5, 0.95, 0.99), strict=True):
            assert is_within_rank_error(value, exact[namespace, day], quantile, 0.001)


def test_rightsizing_recommendations_are_within_rank_error(spark, data_dir):
    observations = collect_rows(run_sql(statement("sizing_observations"), data_dir))
    exact = {row[:4]: row[4] for row in observations}
    peak_rows = collect_rows(rightsizing_approx(spark, data_dir))
    autoscaling_rows = collect_rows(rightsizing_for_autoscaling(spark, data_dir))
    for rows in (peak_rows, autoscaling_rows):
        assert {row[:4]: row[4] for row in rows} == {
            key: len(v) for key, v in exact.items()
        }
    for *key, _, p95, request, limit in peak_rows:
        assert is_within_rank_error(p95, exact[tuple(key)], 0.95, 0.005)
        assert (request, limit) == pytest.approx((1.5 * p95, 3.75 * p95))
    for *key, _, p50, p99, request, limit in autoscaling_rows:
        assert is_within_rank_error(p50, exact[tuple(key)], 0.5, 0.005)
        assert is_within_rank_error(p99, exact[tuple(key)], 0.99, 0.005)
        assert (request, limit) == pytest.approx((p50, 2.5 * p99))
