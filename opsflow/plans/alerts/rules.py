"""Alert rules for workloads, the secret store, the data platform and triage guardrails."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.labels import label, series_of
from opsflow.namespaces import APPLICATION_NAMESPACE, DEFAULT_NAMESPACE
from opsflow.operators.counters import compute_counter_rates, compute_window_stats
from opsflow.operators.joins import join_on
from opsflow.operators.series import instant_values
from opsflow.operators.ticks import WindowGrid, sliding_sums
from opsflow.plans.alerts.evaluation import (
    AbsenceCondition,
    AlertRule,
    DecisionCondition,
    SampleCondition,
    ThresholdCondition,
)
from opsflow.plans.metrics import resources, secret_store
from opsflow.plans.triage.reports import MAX_DAILY_COST_USD, MAX_REJECT_SHARE

MINUTE = timedelta(minutes=1)

MAX_MEMORY_RATIO = 0.8
MAX_STORE_ERROR_RATIO = 0.05

DAG_SUCCESS_METRIC = "dag_run_duration_success"
FAILED_RUN_DURATION_METRIC = "dag_run_duration_failed"


def workload_rules(namespace: str = DEFAULT_NAMESPACE) -> list[AlertRule]:
    """Return alert rules for the pods and deployments in ``namespace``."""
    namespace_series = partial(series_of, namespace=namespace)
    replicas = namespace_series("kube_deployment_status_replicas_available")
    return [
        AlertRule(
            "crash_loop",
            "A container keeps restarting",
            "critical",
            5 * MINUTE,
            SampleCondition(
                namespace_series(resources.CONTAINER_RESTARTS),
                _detect_container_restarts,
            ),
        ),
        AlertRule(
            "high_memory",
            "A container's memory is close to its limit",
            "warning",
            5 * MINUTE,
            SampleCondition(
                namespace_series(
                    resources.CONTAINER_MEMORY, resources.CONTAINER_MEMORY_LIMIT
                ),
                _detect_high_memory_usage,
            ),
        ),
        AlertRule(
            "backend_down",
            "The backend has no replica available",
            "critical",
            MINUTE,
            ThresholdCondition(
                replicas & label("deployment").contains("backend"), F.col("value") == 0
            ),
        ),
    ]


def secret_store_rules() -> list[AlertRule]:
    """Return alert rules for the secret store."""
    return [
        AlertRule(
            "store_sealed",
            "The secret store is sealed",
            "critical",
            MINUTE,
            ThresholdCondition(series_of(secret_store.UNSEALED), F.col("value") == 0),
        ),
        AlertRule(
            "store_down",
            "The secret store reports no metrics",
            "critical",
            2 * MINUTE,
            AbsenceCondition(series_of(secret_store.UNSEALED)),
        ),
        AlertRule(
            "store_errors",
            "Too many requests to the secret store fail",
            "warning",
            5 * MINUTE,
            SampleCondition(
                series_of(secret_store.REQUESTS), _detect_secret_store_errors
            ),
        ),
        AlertRule(
            "lease_count",
            "The secret store holds too many leases",
            "warning",
            10 * MINUTE,
            ThresholdCondition(series_of(secret_store.LEASES), F.col("value") > 10000),
        ),
        AlertRule(
            "no_leader",
            "A secret store node has lost touch with its leader",
            "critical",
            2 * MINUTE,
            ThresholdCondition(
                series_of(secret_store.LEADER_CONTACT), F.col("value") > 1000
            ),
        ),
    ]


def data_platform_rules() -> list[AlertRule]:
    """Return alert rules for replicas, batch jobs, backups and policy violations."""
    failed_jobs = series_of("kube_job_status_failed", namespace=APPLICATION_NAMESPACE)
    violations = series_of("policy_results_total", policy_result="fail")
    return [
        AlertRule(
            "replica_lag",
            "A read replica has fallen behind",
            "warning",
            2 * MINUTE,
            ThresholdCondition(
                series_of("pg_replication_lag_seconds"), F.col("value") > 5
            ),
        ),
        AlertRule(
            "dag_failed",
            "A batch job has failed",
            "critical",
            MINUTE,
            SampleCondition(
                series_of(DAG_SUCCESS_METRIC, FAILED_RUN_DURATION_METRIC),
                _detect_recent_run_failures,
            ),
        ),
        AlertRule(
            "scheduler_stopped",
            "The batch scheduler has stopped",
            "critical",
            5 * MINUTE,
            ThresholdCondition(series_of("scheduler_heartbeat"), F.col("value") < 1),
            lower_is_worse=True,
        ),
        AlertRule(
            "backup_failed",
            "A database backup has failed",
            "critical",
            5 * MINUTE,
            ThresholdCondition(
                failed_jobs & label("job_name").startswith("pg-backup-"),
                F.col("value") > 0,
            ),
        ),
        AlertRule(
            "violations_rising",
            "New policy violations keep appearing",
            "warning",
            5 * MINUTE,
            SampleCondition(violations, _detect_violation_increase),
        ),
    ]


def triage_guardrail_rules() -> list[AlertRule]:
    """Return alert rules for automated triage."""
    return [
        AlertRule(
            "scoring_cost",
            "Triage is over its daily model budget",
            "warning",
            5 * MINUTE,
            DecisionCondition(_detect_budget_overrun),
        ),
        AlertRule(
            "rejection_drift",
            "Triage is rejecting an unusual share of claims",
            "warning",
            10 * MINUTE,
            DecisionCondition(_detect_high_rejection_rate),
        ),
        AlertRule(
            "breaker_tripped",
            "The triage budget breaker has tripped",
            "critical",
            MINUTE,
            DecisionCondition(_detect_circuit_breaker_trips),
        ),
    ]


def get_all_rules() -> list[AlertRule]:
    """Return the alert rules from all four groups."""
    groups = (
        workload_rules,
        secret_store_rules,
        data_platform_rules,
        triage_guardrail_rules,
    )
    return [rule for group in groups for rule in group()]


def get_infrastructure_gauge_rules() -> list[AlertRule]:
    """Return the shared infrastructure threshold rules that the streaming job also evaluates."""
    names = (
        "store_sealed",
        "lease_count",
        "no_leader",
        "replica_lag",
        "scheduler_stopped",
    )
    return [
        rule
        for rule in secret_store_rules() + data_platform_rules()
        if rule.name in names
    ]


def _filter_above_threshold(
    ticks: DataFrame, value: Column, threshold: float
) -> DataFrame:
    return ticks.withColumn("value", value).where(F.col("value") > threshold)


def _detect_container_restarts(counters: DataFrame) -> DataFrame:
    return _filter_above_threshold(
        compute_counter_rates(counters, 5 * MINUTE), 60 * F.col("rate"), 0
    )


def _detect_violation_increase(counters: DataFrame) -> DataFrame:
    return _filter_above_threshold(
        compute_counter_rates(counters, 10 * MINUTE), F.col("increase"), 0
    )


def _detect_high_memory_usage(samples: DataFrame) -> DataFrame:
    return _filter_above_threshold(
        resources.compute_memory_utilization(samples),
        F.col("used_share"),
        MAX_MEMORY_RATIO,
    )


def _detect_secret_store_errors(samples: DataFrame) -> DataFrame:
    rates_by_tick = secret_store.compute_request_rates(samples).groupBy("tick")
    error_ratios = rates_by_tick.agg(secret_store.error_ratio().alias("share"))
    return _filter_above_threshold(error_ratios, F.col("share"), MAX_STORE_ERROR_RATIO)


def _detect_recent_run_failures(samples: DataFrame) -> DataFrame:
    """Find DAGs with no successful run whose failed-run duration metric recently changed."""
    recent_failures = (
        compute_window_stats(
            samples.where(series_of(FAILED_RUN_DURATION_METRIC)), 10 * MINUTE
        )
        .where(F.col("changes") > 0)
        .select(label("dag_id").alias("dag_id"), "tick")
        .distinct()
    )
    unsuccessful_dags = (
        instant_values(samples.where(series_of(DAG_SUCCESS_METRIC)))
        .where(F.col("value") == 0)
        .withColumn("dag_id", label("dag_id"))
    )
    return join_on(unsuccessful_dags, recent_failures, ["dag_id", "tick"], "left_semi")


def _sum_decision_windows(totals: DataFrame, hours: int, *measures: str) -> DataFrame:
    measure_columns = {name: F.col(name) for name in measures}
    return sliding_sums(
        totals, "tick", measure_columns, WindowGrid(timedelta(hours=hours))
    )


def _detect_budget_overrun(totals: DataFrame) -> DataFrame:
    rolling_cost = _sum_decision_windows(totals, 24, "micro_dollars")
    return _filter_above_threshold(
        rolling_cost, F.col("micro_dollars") / 1_000_000, MAX_DAILY_COST_USD
    )


def _detect_high_rejection_rate(totals: DataFrame) -> DataFrame:
    rolling_counts = _sum_decision_windows(totals, 1, "rejected", "decided")
    return _filter_above_threshold(
        rolling_counts, F.try_divide("rejected", "decided"), MAX_REJECT_SHARE
    )


def _detect_circuit_breaker_trips(totals: DataFrame) -> DataFrame:
    rolling_trips = _sum_decision_windows(totals.where(F.col("trips") > 0), 24, "trips")
    return rolling_trips.withColumnRenamed("trips", "value")
