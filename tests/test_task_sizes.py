"""Test that driver and per-task data sizes stay bounded regardless of input compression."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from opsflow.plans.alerts.evaluation import AlertRule, SampleCondition, compute_episodes
from opsflow.plans.alerts.rules import workload_rules
from opsflow.plans.claims.jobs import merge_claims_load
from opsflow.session import overridden
from opsflow.streaming.jobs import track_alert_states
from tests.building import ago, write_inbox_file
from tests.comparing import assert_same_rows, collect_rows
from tests.test_plans import JOBS, get_executed_plan


@pytest.fixture
def traced(monkeypatch):
    """Run a job and return its rows plus the executed plans of its result and Parquet writes."""

    def run(job, *job_args) -> tuple[list[tuple], str]:
        plans, write_parquet = [], DataFrameWriter.parquet

        def record_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
            plans.append(get_executed_plan(writer._df))
            write_parquet(writer, *args, **options)

        with monkeypatch.context() as patched:
            patched.setattr(DataFrameWriter, "parquet", record_plan_and_write)
            result = job(*job_args)
        plans.append(get_executed_plan(result))
        return collect_rows(result), "".join(plans)

    return run


def get_label_join_strategies(plans: str) -> set[str]:
    """Return the strategies used to join object labels (left) to selector entries (right)."""
    joins = re.findall(r"\w+Join \[coalesce\(entry#.*array_except.*", plans)
    return {re.search("BuildLeft|BuildRight|SortMergeJoin", join)[0] for join in joins}


def test_admission_broadcasts_selectors_not_pods(spark, odd_dir, traced):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        _, plans = traced(JOBS["pod_admission"], spark, odd_dir)
    assert get_label_join_strategies(plans) == {"BuildRight"}


def patch_rows_per_task(monkeypatch, rows_per_task: int) -> None:
    monkeypatch.setattr("opsflow.operators.tasks.UNCOUNTED_BYTES", -1)
    monkeypatch.setattr("opsflow.operators.tasks.ROWS_PER_TASK", rows_per_task)


def get_min_shuffle_tasks(plans: str, key: str) -> int:
    """Return the minimum guaranteed task count across shuffles on ``key``.

    Shuffles without an explicit partition count are counted as one, as Spark may coalesce them.
    """
    shuffles = re.findall(
        rf"Exchange hashpartitioning\(.*\b(?:{key})#.*, (\d+)\), (\w+)", plans
    )
    return min(
        int(tasks) if origin == "REPARTITION_BY_NUM" else 1
        for tasks, origin in shuffles
    )


def test_alert_stream_tasks_scale_with_sample_count(
    spark, tmp_path, traced, monkeypatch
):
    patch_rows_per_task(monkeypatch, 10)
    for minutes in (4, 2):
        rows = [
            ("vault_core_unsealed", f"pod={n}", ago(minutes=minutes), 0)
            for n in range(150)
        ]
        inbox = write_inbox_file(tmp_path / "inbox", "metric_samples", rows + rows[:9])
        states, plans = traced(track_alert_states, spark, inbox, f"{tmp_path}/out")
    assert len(states) == 150 * 9 and {row[4] for row in states} == {ago(minutes=4)}
    assert get_min_shuffle_tasks(plans, "metric") >= 15


def test_monitored_samples_are_written_without_sorting_whole_input_splits(
    spark, tables, traced
):
    data_dir = tables(
        metric_samples=[("vault_core_unsealed", "", ago(hours=1), 0)], decisions=[]
    )
    alerts, plans = traced(JOBS["alert_measurements"], spark, data_dir)
    assert [row[:4] for row in alerts] == [("store_sealed", "", ago(minutes=59), 0)]
    assert not re.search(r"Sort \[metric#\d+ ASC NULLS FIRST\]", plans)


@pytest.fixture
def plans_when_large(spark, traced, monkeypatch):
    """Return a job's plans at 100 rows per task, asserting that its output is unchanged."""

    def run(job_name: str, data_dir: str) -> str:
        expected = collect_rows(JOBS[job_name](spark, data_dir))
        patch_rows_per_task(monkeypatch, 100)
        rows, plans = traced(JOBS[job_name], spark, data_dir)
        assert expected
        assert_same_rows(rows, expected)
        return plans

    return run


def make_increasing_samples(metric: str, *label_sets: str) -> list[tuple]:
    """Return 1,000 samples per label set: 20 increasing samples for each of 50 pods."""
    return [
        (
            metric,
            f"{labels},pod={pod}",
            ago(seconds=4000 - 29 * n),
            n * (pod + 1) * (index + 1),
        )
        for index, labels in enumerate(label_sets)
        for pod in range(50)
        for n in range(20)
    ]


def test_counter_rate_tasks_scale_with_sample_count(tables, plans_when_large):
    data_dir = tables(
        metric_samples=make_increasing_samples("jobs_total", "queue=a", "queue=b")
    )
    assert (
        get_min_shuffle_tasks(plans_when_large("counter_rate", data_dir), "labels")
        >= 20
    )


def test_notification_tasks_scale_with_monitored_sample_count(
    spark, tables, traced, monkeypatch
):
    patch_rows_per_task(monkeypatch, 50)
    restarts = make_increasing_samples(
        "kube_pod_container_status_restarts_total", "namespace=default"
    )
    data_dir = tables(metric_samples=restarts, decisions=[])
    alerts, plans = traced(
        JOBS["alert_notifications"], spark, data_dir, None, workload_rules()[:1]
    )
    assert [row[0] for row in alerts] == ["crash_loop"] * 50
    assert get_min_shuffle_tasks(plans, "metric") >= 20


def test_rule_evaluation_bounds_rows_per_task_for_highly_compressed_samples(spark):
    samples = spark.range(0, 3_000_000, numPartitions=1).selectExpr(
        "'up' AS metric",
        "concat('pod=', id % 1000) AS labels",
        "timestamp_seconds(id div 1000 * 30) AS ts",
        "1D AS value",
    )
    rows_by_task = {}

    def record_partition_sizes(df: DataFrame) -> DataFrame:
        rows_by_task.update(df.groupBy(F.spark_partition_id()).count().collect())
        return df.withColumnRenamed("ts", "tick")

    rule = AlertRule(
        "up",
        "A pod is up",
        "warning",
        timedelta(),
        SampleCondition(F.lit(True), record_partition_sizes),
    )
    # Mimic a large table, where Spark does not shrink input splits just to use all cores.
    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}):
        compute_episodes([rule], samples)
    assert sum(rows_by_task.values()) == 3_000_000
    assert max(rows_by_task.values()) <= 2_000_000


def test_memory_pressure_tasks_scale_with_sample_count(tables, plans_when_large):
    usage = make_increasing_samples("container_memory_working_set_bytes", "container=a")
    limits = make_increasing_samples("container_spec_memory_limit_bytes", "container=a")
    plans = plans_when_large(
        "container_memory_pressure", tables(metric_samples=usage + limits)
    )
    assert get_min_shuffle_tasks(plans, "labels") >= 20


def test_histogram_alert_tasks_scale_with_sample_count(tables, plans_when_large):
    data_dir = tables(
        metric_samples=make_increasing_samples("wait_seconds_bucket", "le=1", "le=+Inf")
    )
    assert (
        get_min_shuffle_tasks(
            plans_when_large("histogram_latency_alerts", data_dir), "metric"
        )
        >= 20
    )


def test_long_window_tasks_scale_with_covered_tick_count(tables, plans_when_large):
    two_series = make_increasing_samples("http_request_total", "status=500")[:40]
    plans = plans_when_large("slo_error_budget", tables(metric_samples=two_series))
    assert get_min_shuffle_tasks(plans, "labels") >= 2 * 720 / 100


def test_large_load_merges_with_stored_claims_in_one_shuffle(
    spark, tables, tmp_path, traced, monkeypatch
):
    monkeypatch.setattr("opsflow.sources.keyed.MAX_BROADCAST_ROWS", 0, raising=False)
    loads = [
        [(1, 5), (2, 5), (4, 5)],
        [(1, 7), (2, 4)],
        [(1, 6), (2, 6), (3, 1), (3, 2000)],
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for load_id, load in enumerate(loads):
            data_dir = tables(
                raw_claims=[(claim_id, "m", amount) for claim_id, amount in load]
            )
            claims, plans = traced(
                merge_claims_load, spark, data_dir, str(tmp_path), str(load_id)
            )
    expected = [(1, 7, "low"), (2, 6, "low"), (3, 2000, "medium"), (4, 5, "low")]
    assert sorted((row[0], row[2], row[-1]) for row in claims) == expected
    # One shuffle each for the merge, the partitioned write and the read.
    assert plans.count("Exchange hashpartitioning") == 3


def test_latency_quantile_tasks_scale_with_sample_count(tables, plans_when_large):
    buckets = make_increasing_samples(
        "http_request_duration_seconds_bucket", "le=1", "le=+Inf"
    )
    plans = plans_when_large(
        "service_latency_quantiles", tables(metric_samples=buckets)
    )
    assert get_min_shuffle_tasks(plans, "labels|service") >= 20


def test_pods_are_not_broadcast_when_selectors_exceed_broadcast_limit(
    spark, odd_dir, traced, monkeypatch
):
    expected = collect_rows(JOBS["pod_policy_scan"](spark, odd_dir))
    monkeypatch.setattr("opsflow.operators.tasks.MAX_BROADCAST_ROWS", 0)
    report, plans = traced(JOBS["pod_policy_scan"], spark, odd_dir)
    assert get_label_join_strategies(plans) == {"SortMergeJoin"}
    assert_same_rows(report, expected)
