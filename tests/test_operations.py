"""Tests for the parameters and output files of the alert, log, cost and security jobs."""

import csv
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from opsflow.functions import json
from opsflow.functions.labels import series_of
from opsflow.plans.alerts import jobs as alerts
from opsflow.plans.alerts.evaluation import AlertRule, AlertRoutes, ThresholdCondition
from opsflow.plans.cost import jobs as cost
from opsflow.plans.logs import jobs as logs
from opsflow.plans.logs.retention import RETENTION_DAYS, apply_retention
from opsflow.plans.logs.search import FieldSearch, LineSearch
from opsflow.plans.metrics import jobs as metrics
from opsflow.plans.security import jobs as security
from opsflow.plans.security.admission import with_defaults
from opsflow.plans.security.audit import AuditSearch
from opsflow.sources.tables import filter_objects_by_kind, read_table
from tests.building import ago, at, write_inbox_file, entries
from tests.comparing import assert_same_rows, collect_rows


def make_cluster_objects(*objects: tuple) -> list[dict]:
    """Build cluster object rows from (kind, namespace, name, extra columns) tuples."""
    return [
        {
            "uid": uid,
            "kind": kind,
            "namespace": ns,
            "name": name,
            "created_at": ago(days=9),
            **extra,
        }
        for uid, (kind, ns, name, extra) in enumerate(objects)
    ]


def test_custom_rule_fires_after_pending_period_and_routes_to_receiver(
    spark, tables, tmp_path
):
    series = {"pod=slow": {90: 9, 0: 0}, "pod=blip": {60: 9, 0: 0}}
    samples = [
        ("queue", k, ago(seconds=s), v)
        for k, vs in series.items()
        for s, v in vs.items()
    ]
    condition = ThresholdCondition(series_of("queue"), F.col("value") > 5)
    rule = AlertRule(
        "backlog", "The queue is long", "minor", timedelta(minutes=1), condition
    )
    input_dir = tables(metric_samples=samples, decisions=[])
    routes = AlertRoutes({"minor": "mail"})
    notifications_df = alerts.alert_notifications(
        spark, input_dir, str(tmp_path), [rule], routes
    )
    assert collect_rows(notifications_df, "fired_at", "resolved_at", "summary") == [
        (ago(seconds=30), ago(seconds=0), "The queue is long, pod slow")
    ]
    assert (tmp_path / "alert_notifications" / "receiver=mail").is_dir()
    assert spark.read.parquet(f"{tmp_path}/alert_history").count() == 2


def test_malformed_webhooks_are_quarantined(spark, tables, tmp_path):
    # The webhook payloads and the model response are synthetic.
    messages = [
        (1, "alerts.webhook", ago(), None, "{}"),
        (2, "alerts.webhook", ago(), None, "{"),
    ]
    messages += [
        (3, "oncall.reply", ago(), 1, 'So: {"severity": "low", "evidence": ["a", 1]}')
    ]
    input_dir = tables(inbound_messages=messages)
    reports_df = alerts.oncall_incident_reports(spark, input_dir, str(tmp_path))
    expected_text = (
        ":white_circle: *On-call Alert Investigation*\n\n*Summary:* \n*Likely cause:* \n\n"
        "*Evidence:*\n  • `a`\n\n*Recommended actions:*\n"
    )
    assert collect_rows(reports_df) == [(1, "UnknownAlert", 3, "low", expected_text)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_webhooks"), "body"
    ) == [("{",)]


def test_error_ratio_is_null_without_error_series_unless_fill_zero(spark, tables):
    samples = [
        ("http_request_total", "status=200", ago(seconds=s), 500 - s) for s in (90, 0)
    ]
    input_dir = tables(metric_samples=samples)
    for fill_zero, expected_ratio in ((False, None), (True, 0.0)):
        ratio_df = metrics.service_error_ratio(spark, input_dir, fill_zero=fill_zero)
        assert collect_rows(ratio_df, "request_rate", "error_ratio") == [
            (1.0, expected_ratio)
        ]


def test_release_is_promoted_after_passing_at_both_canary_weights(spark, tables):
    def make_run(release, weight, minutes_ago):
        details = {
            "canary": ("web", release, weight),
            "created_at": ago(minutes=minutes_ago),
        }
        return ("AnalysisRun", "shop", f"{release}-{weight}", details)

    runs = [
        make_run("good", 10, 20),
        make_run("good", 30, 19),
        make_run("half", 10, 20),
    ]
    runs += [
        make_run("bad", 10, 20),
        make_run("bad", 30, 18),
        make_run("silent", 10, 5),
    ]
    readings = [("web-1", 20, 1), ("web-2", 17, 0), ("db-1", 20, 0)]
    samples = [
        (
            "kube_pod_status_ready",
            f"condition=true,namespace=shop,pod={pod}",
            ago(minutes=m),
            ready,
        )
        for pod, m, ready in readings
    ]
    input_dir = tables(
        cluster_objects=make_cluster_objects(*runs), metric_samples=samples
    )
    verdicts_df = metrics.canary_readiness_verdict(spark, input_dir).orderBy("uid")
    expected = [(3, True), (3, True), (3, False), (3, False), (2, False), (0, False)]
    assert collect_rows(verdicts_df, "checks_passed", "promoted") == expected


def test_log_searches_accept_custom_labels_and_predicates(spark, tables):
    lines = ["slow disk", "slow probe", '{"db": {"ms": 9}}', '{"db": {"ms": "9"}}']
    rows = [
        (ago(days=5), "shop", pod, "c", None, line) for line in lines for pod in "ab"
    ]
    input_dir = tables(pod_logs=rows)
    line_searches = {"disk": LineSearch({"pod": "a"}, ["slow"], ["probe"])}
    field_searches = {
        "db": FieldSearch("db.ms", json.number_at, lambda ms: ms > 5, {"pod": "b"})
    }
    assert collect_rows(
        logs.log_line_search(spark, input_dir, line_searches), "pod", "line"
    ) == [("a", lines[0])]
    matches_df = logs.json_log_search(spark, input_dir, field_searches)
    assert collect_rows(matches_df, "pod", "line") == [("b", lines[2])]
    timeline_df = logs.log_timeline(
        spark, input_dir, {"pod": "a"}, ago(days=5), ago(days=4)
    )
    assert sorted(collect_rows(timeline_df, "position", "entry")) == [
        (1, " [] "),
        (2, " [] "),
    ]


def test_retention_is_configurable_per_class_and_idempotent(spark, odd_dir, tmp_path):
    overrides = {"application_logs": 1}
    report_df = logs.telemetry_retention(spark, odd_dir, str(tmp_path), days=overrides)
    by_class = {name: stats for name, *stats in collect_rows(report_df)}
    assert by_class["application_logs"][0] == 1 and by_class["application_logs"][
        3
    ] >= ago(days=1)
    assert by_class["security_logs"][3] == ago(days=90)
    retained_df = spark.read.parquet(f"{tmp_path}/retained_pod_logs")
    assert (
        apply_retention(
            retained_df, "pod_logs", ago(), RETENTION_DAYS | overrides
        ).count()
        == retained_df.count()
    )
    with pytest.raises(ValueError, match="classes"):
        logs.telemetry_retention(spark, odd_dir, days={"traces": 3})


def make_charge(amount, day, **labels):
    usage_time = at(f"2026-07-{day:02}")
    return (
        "project",
        usage_time.date(),
        usage_time,
        "202607",
        "",
        amount,
        entries(**labels),
    )


def test_showback_export_writes_standard_csv_and_overwrites_output(
    spark, tables, tmp_path
):
    teams = [' a,"b" ', "é\\", "two\r\nlines"]
    for names in (["earlier"], teams):
        input_dir = tables(
            billing_export=[make_charge(1.5, 1, team=name) for name in names]
        )
        cost.weekly_showback_export(spark, input_dir, str(tmp_path))
    rows = []
    for path in (tmp_path / "weekly_showback").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            rows += [
                (r["week_start"], r["team"], r["cost_eur"])
                for r in csv.DictReader(file)
            ]
    assert sorted(rows) == sorted(("2026-06-29", team, "1.500000") for team in teams)


def test_reads_all_billing_exports_matching_glob(spark, tmp_path):
    for name, amount in {"eu-1": 1, "eu-2": 2, "us-1": 4}.items():
        write_inbox_file(
            tmp_path / name,
            "billing_export",
            [make_charge(amount, 1, k8s_namespace="shop")],
        )
    assert collect_rows(
        cost.cost_by_namespace(spark, str(tmp_path), pattern="eu-*")
    ) == [("shop", 3)]
    assert cost.cost_by_namespace(spark, str(tmp_path), days=13, pattern="*").isEmpty()
    with pytest.raises(FileNotFoundError):
        cost.cost_by_namespace(spark, str(tmp_path))


def test_budget_crossing_is_reported_despite_later_credits(spark, tables):
    charges = [
        make_charge(amount, day + 1)
        for day, amount in enumerate([100, 60, 39, 1, -150])
    ]
    crossings_df = cost.budget_crossings(spark, tables(billing_export=charges))
    dates = [date(2026, 7, day) for day in (1, 2, 4)]
    assert collect_rows(crossings_df) == [("project", dates[0], 50, dates[1], dates[2])]


def test_cost_allocation_totals_match_across_dimensions(spark, sample_dir):
    totals = collect_rows(
        cost.cost_allocation(spark, sample_dir).groupBy("dimension").sum()
    )
    assert len(totals) == 5
    assert all(row[1:] == pytest.approx(totals[0][1:]) for row in totals)


def test_environ_read_rules_use_different_process_allowlists(spark, tables):
    read_event = {"kind": "open_read", "container": "c", "file_path": "/proc/1/environ"}
    processes = enumerate(["node", "python", None, "python3"])
    events = [
        (n, ago(), "claims-app", {**read_event, "proc_name": name})
        for n, name in processes
    ]
    findings_df = security.detect_threats(spark, tables(security_events=events))
    assert sorted(collect_rows(findings_df, "event_id", "rule")) == [
        (0, "credential_access"),
        (1, "environ_scraping"),
        (2, "credential_access"),
        (2, "environ_scraping"),
    ]


def test_enforcement_actions_filter_by_process_starts_or_kills(spark, tables):
    payloads = [
        {"kind": "exec", "exe_path": "/bin/sh"},
        {"kind": "exec"},
        {"kind": "ptrace"},
    ]
    input_dir = tables(
        security_events=[
            (n, ago(), "shop", payload) for n, payload in enumerate(payloads)
        ]
    )

    def get_event_ids(**options):
        actions_df = security.enforcement_actions(spark, input_dir, "shop", **options)
        return sorted(n for (n,) in collect_rows(actions_df, "event_id"))

    assert (
        get_event_ids(only_process_starts=True),
        get_event_ids(only_kills=True),
    ) == ([0, 1], [0, 2])


def test_audit_search_limit_keeps_latest_events(spark, tables):
    entry = {"resource_type": "k8s_cluster", "principal": "ann"}
    input_dir = tables(
        security_events=[(n, ago(days=n), None, None, entry) for n in (1, 1, 2, 3)]
    )
    matches_df = security.sensitive_audit_events(
        spark, input_dir, {"a": AuditSearch("principal", "^a")}, 2
    )
    assert sorted(collect_rows(matches_df, "event_id")) == [(1,), (2,)]


def test_access_requires_single_rbac_rule_matching_entire_request(spark, tables):
    rules = [(["apps"], ["deployments"], ["update"]), ([""], ["pods"], ["*"])]
    binding = {"binding": ("Role", "deployer", [("ServiceAccount", "ci", "bot")])}
    objects = make_cluster_objects(
        ("Role", "shop", "deployer", {"rules": rules}),
        ("RoleBinding", "shop", "b", binding),
    )
    cases = {
        ("shop", "apps", "deployments", "update"): True,
        ("shop", "", "pods", "delete"): True,
        ("shop", "apps", "deployments", "delete"): False,
        ("shop", "", "pods/exec", "create"): False,
        ("shop", "", "pods", None): False,
        ("bank", "", "pods", "get"): False,
    }
    bot = {"principal": "system:serviceaccount:ci:bot"}
    events = [
        (
            n,
            ago(),
            namespace,
            None,
            {**bot, "api_group": group, "resource": resource, "verb": verb},
        )
        for n, (namespace, group, resource, verb) in enumerate(cases)
    ]
    audit_df = security.access_audit(
        spark, tables(security_events=events, cluster_objects=objects)
    )
    assert dict(collect_rows(audit_df, "event_id", "allowed")) == dict(
        enumerate(cases.values())
    )


def test_connection_must_be_allowed_by_egress_and_ingress_policies(spark, tables):
    def make_policy(name, app, direction, *allow_rules):
        return (
            "NetworkPolicy",
            "shop",
            name,
            {"netpol": (app, [direction], list(allow_rules))},
        )

    allow_from_web = ("Ingress", None, entries(app="web"), 80, None)
    objects = make_cluster_objects(
        *[
            ("Pod", "shop", app, {"labels": entries(app=app)})
            for app in ("web", "api", "db")
        ],
        make_policy("closed", None, "Ingress"),
        make_policy("in", entries(app="api"), "Ingress", allow_from_web),
        make_policy("out", entries(app="db"), "Egress"),
    )
    flows = [
        ("web", "api", 80),
        ("web", "api", 22),
        ("web", "db", 80),
        ("db", "api", 80),
    ]
    connect_event = {"kind": "connect", "peer_namespace": "shop"}
    events = [
        (
            n,
            ago(),
            "shop",
            {**connect_event, "pod": pod, "peer_pod": peer, "remote_port": port},
        )
        for n, (pod, peer, port) in enumerate(flows)
    ]
    input_dir = tables(security_events=events, cluster_objects=objects)
    verdicts = [
        row[1:3]
        for row in sorted(collect_rows(security.network_flow_audit(spark, input_dir)))
    ]
    assert verdicts == [(True, True), (True, False), (True, False), (False, False)]


def test_applying_pod_defaults_is_idempotent(spark, odd_dir):
    pods_df = filter_objects_by_kind(
        read_table(spark, odd_dir, "cluster_objects"), "Pod"
    )
    defaulted_df = with_defaults(
        pods_df.select("uid", "namespace", "labels", "pod.containers")
    )
    expected_df = defaulted_df.withColumn("changed", F.lit(False))
    assert_same_rows(
        collect_rows(with_defaults(defaulted_df)), collect_rows(expected_df)
    )


def test_single_pod_without_containers_has_zero_cost_and_is_ranked(spark, tables):
    node = {
        "uid": 1,
        "kind": "Node",
        "name": "n",
        "price": {"cpu_hour": 1, "gib_hour": 1},
    }
    pod = {
        "uid": 2,
        "kind": "Pod",
        "namespace": "a",
        "pod": {"node": "n", "deployment": "web"},
    }
    objects = [{**row, "created_at": ago(days=30)} for row in (node, pod)]
    input_dir = tables(cluster_objects=objects, metric_samples=[])
    assert set(collect_rows(cost.cost_allocation(spark, input_dir), "cost_eur")) == {
        (0,)
    }
    assert collect_rows(cost.top_workloads(spark, input_dir), "deployment") == [
        ("web",)
    ]


@pytest.mark.parametrize("superseded", [1e18, float("inf")])
def test_incident_evidence_ignores_superseded_samples(spark, tables, superseded):
    body = '{"commonLabels": {"namespace": "a"}, "alerts": [{"pod": "p"}]}'
    series = ("container_memory_working_set_bytes", "container=c,namespace=a,pod=p")
    input_dir = tables(
        inbound_messages=[(1, "alerts.webhook", ago(seconds=5), None, body)],
        metric_samples=[
            (*series, ago(seconds=40), superseded),
            (*series, ago(seconds=10), 1000),
        ],
        pod_logs=[],
    )
    assert collect_rows(alerts.incident_evidence(spark, input_dir), "memory_bytes") == [
        (1000,)
    ]


def test_allowlisted_address_is_not_flagged_on_any_port(spark, tables):
    connect_event = {
        "kind": "connect",
        "app": "backend",
        "container": "c",
        "remote_port": 22,
    }
    payloads = [{**connect_event, "remote_ip": ip} for ip in ("x", "y", None)]
    input_dir = tables(
        security_events=[(n, ago(), "a", payload) for n, payload in enumerate(payloads)]
    )
    findings_df = security.detect_threats(spark, input_dir, allowed_addresses=["x"])
    assert sorted(collect_rows(findings_df, "event_id")) == [(1,), (2,)]
    review_df = security.outbound_destination_review(spark, input_dir, ["x"])
    expected = {"x": "allowed_address", "y": "unexpected", None: "unexpected"}
    assert dict(collect_rows(review_df, "remote_ip", "verdict")) == expected
