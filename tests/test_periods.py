"""Check that a time-bounded run matches a full-history run filtered to the same range."""

import re

import pytest

from opsflow.cli import discover_commands
from tests.comparing import assert_same_rows, collect_rows
from tests.test_plans import get_executed_plan

PERIOD_COLUMN_BY_JOB = {
    "counter_rate": "tick",
    "instant_values": "tick",
    "slo_burn_rate": "tick",
    "log_error_rate": "tick",
    "triage_cost_timeline": "tick",
    "log_volume_hourly": "hour_end",
    "histogram_latency_alerts": "first_at",
    "secret_store_alerts": "pending_at",
    "triage_guardrail_alerts": "pending_at",
    "alert_notifications": "fired_at",
}


@pytest.mark.parametrize(("name", "column"), PERIOD_COLUMN_BY_JOB.items())
def test_bounded_run_matches_filtered_full_run(spark, odd_dir, name, column):
    job = discover_commands()[name]
    full_result = job(spark, odd_dir).toArrow()
    timestamps = full_result[column].to_pylist()
    start, end = (sorted(timestamps)[len(timestamps) * i // 3] for i in (1, 2))
    expected = [
        row
        for row, ts in zip(collect_rows(full_result), timestamps, strict=True)
        if start <= ts <= end
    ]
    bounded_df = job(spark, odd_dir, start=start, end=end)
    if name in ("counter_rate", "instant_values", "log_error_rate"):
        assert re.search(
            r"GreaterThanOrEqual\(ts,.*LessThanOrEqual\(ts,",
            get_executed_plan(bounded_df),
        )
    assert_same_rows(collect_rows(bounded_df), expected)


def test_timeline_starting_mid_episode_preserves_episode_start(spark, odd_dir):
    job = discover_commands()["alert_state_timeline"]
    full_result = job(spark, odd_dir).toArrow()
    firing_ticks = sorted(
        row["tick"] for row in full_result.to_pylist() if row["state"] == "firing"
    )
    start = firing_ticks[len(firing_ticks) // 3]
    end = firing_ticks[len(firing_ticks) * 2 // 3]
    ticks = full_result["tick"].to_pylist()
    expected = [
        row
        for row, tick in zip(collect_rows(full_result), ticks, strict=True)
        if start <= tick <= end
    ]
    bounded_df = job(spark, odd_dir, start=start, as_of=end)
    assert "LessThanOrEqual(ts," in get_executed_plan(bounded_df)
    assert_same_rows(collect_rows(bounded_df), expected)
