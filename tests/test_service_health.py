"""Test service, node, audit and image reports on synthetic rows with hand-computed results."""

import json

from opsflow.plans.logs.jobs import request_summary
from opsflow.plans.metrics import jobs as metrics
from opsflow.plans.security.jobs import audit_levels, vulnerability_gate
from tests.building import ago
from tests.comparing import assert_same_rows, collect_rows

NOW = ago()


def make_counter_samples(
    metric: str, labels: str, increase: float, seconds: int
) -> list[tuple]:
    """Return two counter samples, one ``seconds`` ago and one now, both well above zero."""
    return [
        (metric, labels, ago(seconds=seconds), 1e6),
        (metric, labels, NOW, 1e6 + increase),
    ]


def requests(seconds: int) -> list[tuple]:
    increases = {
        "a,status=200": 998,
        "a,status=503": 2,
        "b,status=200": 3000,
        "b,status=5000": 0,
    }
    return [
        sample
        for labels, increase in increases.items()
        for sample in make_counter_samples(
            "http_request_total", f"service={labels}", increase, seconds
        )
    ]


def test_error_budget_extrapolates_half_month_to_full_month(spark, tables):
    budget = metrics.slo_error_budget(
        spark, tables(metric_samples=requests(15 * 86400))
    )
    expected = [
        ("a", NOW, 2000.0, 4.0, 0.998, -43.2, "yellow"),
        (None, NOW, 8000.0, 4.0, 0.9995, 21.6, "green"),
    ]
    assert_same_rows(collect_rows(budget), expected)


def test_burn_rate_is_error_ratio_divided_by_error_budget(spark, tables):
    burn_rates = metrics.slo_burn_rate(spark, tables(metric_samples=requests(1800)))
    assert_same_rows(
        collect_rows(burn_rates), [("a", NOW, 2.0, "yellow"), (None, NOW, 0.5, "green")]
    )


def test_node_utilization_excludes_idle_cpu_and_available_memory(spark, tables):
    samples = [
        *make_counter_samples(
            "node_cpu_seconds_total", "cpu=0,mode=idle,node=n", 150, 150
        ),
        *make_counter_samples(
            "node_cpu_seconds_total", "cpu=1,mode=idle,node=n", 30, 150
        ),
        *make_counter_samples(
            "node_cpu_seconds_total", "cpu=1,mode=user,node=n", 120, 150
        ),
        ("node_memory_MemAvailable_bytes", "node=n", NOW, 1),
        ("node_memory_MemTotal_bytes", "node=n", NOW, 4),
    ]
    utilization = metrics.node_utilization(
        spark, tables(metric_samples=samples), end=NOW
    )
    assert_same_rows(collect_rows(utilization), [("n", NOW, 40.0, 75.0)])


def test_p99_equal_to_threshold_does_not_alert(spark, tables):
    buckets = {"fine": (99, 100, 100), "slow": (98, 100, 100)}
    samples = [
        sample
        for pod, increases in buckets.items()
        for bound, increase in zip(("0.5", "1", "+Inf"), increases, strict=True)
        for sample in make_counter_samples(
            "any_seconds_bucket", f"le={bound},pod={pod}", increase, 150
        )
    ]
    episodes = metrics.histogram_latency_alerts(spark, tables(metric_samples=samples))
    expected = [("any_seconds_bucket", "pod=slow", NOW, ago(minutes=-2), 750.0)]
    assert_same_rows(collect_rows(episodes), expected)


def test_redirect_counts_as_failure_for_get_but_not_post(spark, tables):
    responses = [
        ("GET", 200, 100),
        ("GET", 302, 300),
        ("POST", 302, 200),
        ("POST", 400, "9"),
    ]
    lines = [
        (
            ago(seconds=n),
            "n",
            "p",
            "c",
            "app",
            json.dumps(dict(method=m, status=s, duration_ms=ms)),
        )
        for n, (m, s, ms) in enumerate(responses)
    ]
    expected = [("n", "app", 4, 3.0, 4 / 3, 0.5, 290.0, 298.0, False)]
    assert_same_rows(
        collect_rows(request_summary(spark, tables(pod_logs=lines))), expected
    )


def test_first_matching_audit_rule_sets_level(spark, tables):
    defaults = {
        "api_group": "",
        "resource": "pods",
        "verb": "get",
        "stage": "RequestReceived",
    }
    cases = [
        ({"resource": "secrets", "principal": "system:node"}, "RequestResponse"),
        ({"resource": "pods/exec"}, "Metadata"),
        (
            {"api_group": "rbac.authorization.k8s.io", "resource": "roles"},
            "RequestResponse",
        ),
        ({"resource": "configmaps", "verb": "patch"}, "Request"),
        ({"resource": "configmaps", "principal": "system:kube-proxy"}, "None"),
        ({"user_groups": [None, "system:nodes"]}, "None"),
        ({"resource": "secrets", "api_group": None}, "None"),
        ({"stage": None}, "Metadata"),
    ]
    events = [
        (n, NOW, "n", None, defaults | fields)
        for n, (fields, _) in enumerate(cases, start=1)
    ]
    levels = sorted(collect_rows(audit_levels(spark, tables(security_events=events))))
    assert levels == [(n, n, level) for n, (_, level) in enumerate(cases, start=1)]


def test_image_fails_only_on_fixable_high_or_critical_findings_in_latest_scan(
    spark, tables
):
    def make_report(uid, image, days_old, *findings):
        scan = {"image": image, "findings": list(findings)}
        return dict(
            uid=uid,
            kind="VulnerabilityReport",
            created_at=ago(days=days_old),
            scan=scan,
        )

    high_finding = ("f1", None, "HIGH", "1.1")
    reports = [
        make_report(
            1, "mended", 1, ("f2", "p", "CRITICAL", ""), ("f3", "p", "MEDIUM", "2")
        ),
        make_report(2, "mended", 2, high_finding),
        make_report(
            3, "open", 1, high_finding, high_finding, ("f1", "q", "CRITICAL", "3")
        ),
    ]
    result = vulnerability_gate(spark, tables(cluster_objects=reports))
    assert sorted(collect_rows(result)) == [
        ("mended", 1, 0, 0, True),
        ("open", 3, 1, 1, False),
    ]
