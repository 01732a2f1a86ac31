"""Check the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from inspect import signature

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from opsflow.cli import discover_commands
from opsflow.plans.security.network import with_endpoint_selectors
from opsflow.plans.triage.context import build_claim_context
from opsflow.session import overridden
from opsflow.sources.tables import read_table
from opsflow.streaming.claim_events import check_claims_exist

JOBS = discover_commands()

# Disable automatic broadcast joins to simulate production-sized tables.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AUTO_TUNING_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def needs_only_tables(job) -> bool:
    required = [
        p.name for p in signature(job).parameters.values() if p.default is p.empty
    ]
    return required == ["spark", "data_dir"]


def get_executed_plan(df: DataFrame) -> str:
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if needs_only_tables(job)]
)
def test_jobs_avoid_python_udfs_and_use_only_equi_joins(
    spark, odd_dir, written_plans, name
):
    with overridden(spark, NO_BROADCAST_SETTINGS):
        plans = get_executed_plan(JOBS[name](spark, odd_dir)) + "".join(written_plans)
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plans
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("flagged_members", "GreaterThanOrEqual(created_at", "description"),
        ("recent_pending_claims", "EqualTo(status,pending)", "description"),
        ("service_error_ratio", "EqualTo(metric,http_request_total)", None),
        ("log_error_rate", "StringContains(line,ERROR)", "container"),
        ("cost_by_namespace", "GreaterThanOrEqual(partition_date", "sku"),
        ("audit_levels", "IsNotNull(audit)", "method_name"),
        ("vulnerability_gate", "EqualTo(kind,VulnerabilityReport)", "labels"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, odd_dir, name, pushed, unread
):
    plan = get_executed_plan(JOBS[name](spark, odd_dir))
    filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert pushed in filters
    assert unread is None or unread not in read_schema


@pytest.mark.parametrize("name", ["incident_evidence", "canary_readiness_verdict"])
def test_time_bounds_are_pushed_down_to_metric_scans(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr("opsflow.plans.metrics.canary.materialize", lambda df: df)
    scans = re.findall(
        r"metric_samples.*PushedFilters: .*",
        get_executed_plan(JOBS[name](spark, odd_dir)),
    )
    assert scans and all(
        "GreaterThan(ts," in s and "LessThanOrEqual(ts," in s for s in scans
    )


def test_claim_existence_check_does_not_shuffle_claims(spark, table, odd_dir):
    events_df = table(
        "message_id bigint, claim_id bigint, reason string", [(1, 7, None)]
    )
    with overridden(spark, NO_BROADCAST_SETTINGS):
        plan = get_executed_plan(
            check_claims_exist(events_df, read_table(spark, odd_dir, "triage_claims"))
        )
    pattern = r"BroadcastHashJoin .*LeftSemi.*\n.*Filter.*\n.*FileScan .*LessThanOrEqual\(claim_id,7\)"
    assert re.search(pattern, plan)


def test_alert_rules_share_single_decisions_scan(spark, odd_dir, written_plans):
    JOBS["alert_notifications"](spark, odd_dir)
    assert "".join(written_plans).count("decisions.parquet") == 1


@pytest.mark.parametrize(
    "name",
    ["latency_slo", "json_log_search", "statement_stats", "parse_model_decisions"],
)
def test_json_is_parsed_once(spark, odd_dir, name):
    assert get_executed_plan(JOBS[name](spark, odd_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("log_line_search", 0),
        ("pod_defaults", 0),
        ("member_claim_history", 1),
        ("detect_threats", 1),
        ("slowest_statements", 1),
        ("counter_rate", 1),
        ("instant_values", 2),
    ],
)
def test_number_of_shuffles(spark, odd_dir, name, shuffles):
    assert get_executed_plan(JOBS[name](spark, odd_dir)).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name", ["member_claim_history", "triage_context", "triage_budget_breaker"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(JOBS[name](spark, odd_dir))
    )


def test_skewed_member_claims_are_distributed_across_partitions(spark):
    claims_df = spark.range(0, 60_000, numPartitions=8).select(
        F.col("id").alias("claim_id"),
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("member_id"),
        F.date_from_unix_date(F.col("id").cast("int")).alias("claim_date"),
        F.lit("dental").alias("claim_type"),
        F.col("id").alias("amount_eur"),
        F.md5(F.col("id").cast("string")).alias("description"),
        F.lit("pending").alias("status"),
    )
    policies_df = spark.range(500).selectExpr(
        "nullif(id, -1) AS member_id",
        "'basic' AS plan_type",
        "0 AS deductible_eur",
        "9 AS annual_limit_eur",
        "array('dental') AS covered_services",
    )
    with overridden(spark, NO_BROADCAST_SETTINGS | NO_AUTO_TUNING_SETTINGS):
        context_df = build_claim_context(claims_df, claims_df, policies_df).withColumn(
            "task", F.spark_partition_id()
        )
        rows = context_df.select(
            "claim_id", "task", "plan_type", F.size("recent_claims")
        ).collect()
    assert sorted(row.claim_id for row in rows) == list(range(60_000))
    assert {row[2:] for row in rows} == {("basic", 10)}
    assert max(Counter(row.task for row in rows).values()) < 60_000 / 6


def test_external_flows_are_distributed_across_partitions(spark):
    flows_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "'shop' AS source_namespace",
        "string(id % 500) AS source_pod",
        "if(id % 3 = 0, NULL, 'shop') AS target_namespace",
        "if(id % 3 = 0, NULL, string(id % 499)) AS target_pod",
        "id AS port",
        "'TCP' AS protocol",
    )
    pods_df = spark.range(500).selectExpr(
        "'shop'", "string(id)", "array('[]', string(id % 7))"
    )
    reversed_df = flows_df.toDF(
        *flows_df.columns[2:4], *flows_df.columns[:2], *flows_df.columns[4:]
    )
    with overridden(spark, NO_BROADCAST_SETTINGS | NO_AUTO_TUNING_SETTINGS):
        assert "_salt" in get_executed_plan(with_endpoint_selectors(flows_df, pods_df))
        rows = (
            with_endpoint_selectors(reversed_df, pods_df)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert len(rows) == 60_000 > 6 * max(Counter(rows["task"].to_pylist()).values())
