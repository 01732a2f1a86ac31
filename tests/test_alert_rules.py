"""Test every alert rule's threshold and pending period against hand-computed results."""

from datetime import timedelta

import pytest

from opsflow.plans.alerts import evaluation, jobs, rules
from opsflow.sources.tables import read_tables
from tests.building import at, write_tables
from tests.comparing import assert_same_rows, collect_rows

TICKS_PER_DAY = 2880

# Rule, metric, labels, worst healthy value, breaching value, pending period in ticks, severity.
GAUGES = [
    ("store_sealed", "vault_core_unsealed", "a=", 1, 0, 2, "critical"),
    ("lease_count", "vault_expire_num_leases", "a=", 10000, 10001, 20, "warning"),
    (
        "no_leader",
        "vault_raft_leader_lastContact_mean",
        "a=",
        1000,
        1001,
        4,
        "critical",
    ),
    ("replica_lag", "pg_replication_lag_seconds", "a=", 5, 5.5, 4, "warning"),
    ("scheduler_stopped", "scheduler_heartbeat", "a=", 1, 0.5, 10, "critical"),
    ("dag_failed", "dag_run_duration_success", "dag_id=etl", 1, 0, 2, "critical"),
    (
        "backend_down",
        "kube_deployment_status_replicas_available",
        *("deployment=my-backend,namespace=default", 1, 0, 2, "critical"),
    ),
    (
        "backup_failed",
        "kube_job_status_failed",
        *("job_name=pg-backup-1,namespace=claims-app", 0, 1, 10, "critical"),
    ),
    (
        "high_memory",
        "container_memory_working_set_bytes",
        *("container=c,namespace=default", 0.8, 0.81, 10, "warning"),
    ),
]
RESTARTING = "namespace=default"
VIOLATING = "policy_result=fail"


def tick(index: float):
    return at("2026-07-01") + timedelta(seconds=30 * index)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write an hour of data: gauges breach for their pending period, a tick less on another pod."""

    def make_series(
        metric: str, labels: str, value_fn, ticks: int = 120
    ) -> list[tuple]:
        return [(metric, labels, tick(n), value_fn(n)) for n in range(ticks + 1)]

    samples = [
        *make_series("dag_run_duration_failed", "dag_id=etl", lambda n: float(n >= 28)),
        *make_series(
            "kube_pod_container_status_restarts_total",
            RESTARTING,
            lambda n: 9 + (n >= 30),
        ),
        *make_series("policy_results_total", VIOLATING, lambda n: 9 + (n >= 30)),
        *make_series(
            "vault_core_handle_request_count", "status=ok", lambda n: 900 + 19 * n
        ),
        *make_series(
            "vault_core_handle_request_count",
            "status=error",
            lambda n: 90 + n + (n >= 30),
        ),
    ]
    for _, metric, labels, healthy_value, breach_value, pending_ticks, _ in GAUGES:
        for pod, last_tick in (
            (",pod=long", 30 + pending_ticks),
            (",pod=short", 29 + pending_ticks),
        ):
            values = [
                breach_value if 30 <= n <= last_tick else healthy_value
                for n in range(107)
            ]
            samples += make_series(metric, labels + pod, values.__getitem__, 106)
            samples += make_series(
                "container_spec_memory_limit_bytes", labels + pod, lambda _: 1
            )

    # Start at exactly 50 dollars and 3 rejections in 10, then exceed both and trip the breaker.
    outcomes = [("reject" if n < 3 else "approve", 0.9, 0, 0) for n in range(9)]
    outcomes += [
        ("approve", 0.9, 16_666_666, 0),
        ("reject", 0.9, 1, 10),
        ("review", 0, 0, 20),
    ]
    decisions = [
        (n, n, decision, confidence, "", "m", tokens, None, 1, tick(tick_index))
        for n, (decision, confidence, tokens, tick_index) in enumerate(outcomes)
    ]
    tables = {"metric_samples": samples, "decisions": decisions}
    return write_tables(tmp_path_factory.mktemp("alerts"), tables)


def test_rules_are_pending_on_breach_and_fire_after_pending_period(spark, folder):
    expected = [
        ("crash_loop", RESTARTING, 30, 38, None, "critical"),
        ("violations_rising", VIOLATING, 30, 48, 40, "warning"),
        ("store_errors", "", 30, 38, None, "warning"),
        ("store_down", "", 116, 120, 120, "critical"),
        ("scoring_cost", "", 10, TICKS_PER_DAY - 1, 20, "warning"),
        ("rejection_drift", "", 10, 129, 30, "warning"),
        ("breaker_tripped", "", 20, TICKS_PER_DAY + 19, 22, "critical"),
    ]
    for rule, _, labels, _, _, pending_ticks, severity in GAUGES:
        expected.append(
            (
                rule,
                f"{labels},pod=long",
                30,
                30 + pending_ticks,
                30 + pending_ticks,
                severity,
            )
        )
        expected.append(
            (rule, f"{labels},pod=short", 30, 29 + pending_ticks, None, severity)
        )
    assert {row[0] for row in expected} == {rule.name for rule in rules.get_all_rules()}

    tables = read_tables(spark, folder, "metric_samples", "decisions")
    episodes_df = evaluation.compute_episodes(rules.get_all_rules(), *tables)
    assert [dtype for _, dtype in episodes_df.dtypes] == [
        *["string"] * 2,
        *["timestamp"] * 3,
        "string",
    ]
    expected_rows = [
        (*row[:2], *[n and tick(n) for n in row[2:5]], row[5]) for row in expected
    ]
    assert_same_rows(collect_rows(episodes_df), expected_rows)


def test_alerts_fired_in_period_are_measured_over_full_episode(spark, folder):
    measurements = collect_rows(
        jobs.alert_measurements(spark, folder, tick(22), tick(34))
    )
    expected = [
        ("breaker_tripped", "", tick(22), 1.0, 1.0),
        ("rejection_drift", "", tick(30), 1 / 3, 0.5),
        *(
            (
                rule,
                f"{labels},pod=long",
                tick(30 + pending_ticks),
                float(breach_value),
                float(breach_value),
            )
            for rule, _, labels, _, breach_value, pending_ticks, _ in GAUGES
            if pending_ticks <= 4
        ),
    ]
    assert_same_rows([row[:5] for row in measurements], expected)
    assert "5.5" in next(row[5] for row in measurements if row[0] == "replica_lag")
