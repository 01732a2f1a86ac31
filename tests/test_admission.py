"""Test pod policies, admission and quotas against hand-computed results."""

from opsflow.plans.security import jobs
from tests.building import ago, entries
from tests.comparing import assert_same_rows, collect_rows

LABELS = "require-labels"
LIMITS = "require-resource-limits"
NON_ROOT = "require-non-root"
HOSTPATH = "block-hostpath"
OWNER_LABELS = entries(team="claims", cost_centre="7")
COMPLIANT_CONTAINER = {"cpu_limit": "1", "memory_limit": "1Gi", "run_as_non_root": True}


def pod(uid, namespace, containers, volumes=None, **columns):
    metadata = {"uid": uid, "kind": "Pod", "namespace": namespace, "name": f"p{uid}"}
    return {
        **metadata,
        "pod": {"containers": containers, "volumes": volumes},
        **columns,
    }


OBJECTS = [
    pod(1, "default", [COMPLIANT_CONTAINER], labels=OWNER_LABELS),
    pod(2, "claims-app", [{}], labels=OWNER_LABELS),
    pod(
        3,
        "default",
        [{"cpu_limit": ""}],
        [{"host_path": ""}],
        labels=entries(team="claims"),
    ),
    pod(4, "claims-app", [None], labels=entries(managed_by="me", namespace="")),
    pod(5, "claims-app", [{}], annotations=[{"key": "policy/exempt", "value": "true"}]),
    pod(6, None, None),
    pod(7, "default", None, deleted_at=ago()),
    {
        "uid": 8,
        "kind": "PolicyException",
        "namespace": "claims-app",
        "waiver": {
            "policies": [LABELS],
            "selector": entries(managed_by="platform-team"),
        },
    },
]


def test_policy_scan_evaluates_stored_pods_against_namespace_policies(spark, tables):
    report_df = jobs.pod_policy_scan(spark, tables(cluster_objects=OBJECTS))
    results = {
        1: {HOSTPATH: "pass", LABELS: "pass", LIMITS: "pass", NON_ROOT: "pass"},
        2: {HOSTPATH: "pass", LABELS: "pass", LIMITS: "fail"},
        3: {HOSTPATH: "fail", LABELS: "fail", LIMITS: "fail", NON_ROOT: "fail"},
        4: {HOSTPATH: "pass", LABELS: "fail", LIMITS: "fail"},
        5: {HOSTPATH: "pass", LABELS: "fail", LIMITS: "skip"},
        6: {HOSTPATH: "pass"},
    }
    expected = [(uid, *result) for uid in results for result in results[uid].items()]
    assert_same_rows(collect_rows(report_df, "uid", "policy", "result"), expected)


def test_admission_validates_pods_after_applying_defaults(spark, tables):
    admission_df = jobs.pod_admission(spark, tables(cluster_objects=OBJECTS))
    assert [dtype for _, dtype in admission_df.dtypes[3:8]] == ["boolean"] * 2 + [
        "array<string>"
    ] * 3
    assert [row[3:] for row in sorted(collect_rows(admission_df.drop("message")))] == [
        (True, True, [], [], []),
        (True, True, [], [LABELS], [LIMITS]),
        (True, False, [HOSTPATH, LABELS, NON_ROOT, LIMITS], [], []),
        (False, False, [LABELS, LIMITS], [], []),
        (True, True, [], [LABELS, LIMITS], []),
        (False, True, [], [], []),
    ]


def test_quota_sums_are_exact_and_do_not_double_count_replaced_pods(spark, tables):
    containers = [{"cpu_request": "100m", "memory_limit": "junk"}] * 40
    objects = [
        pod(1, "a", containers, created_at=ago(days=9), deleted_at=ago(days=5)),
        pod(2, "a", containers, created_at=ago(days=5)),
        pod(
            3,
            "a",
            [{"cpu_request": "1m"}],
            created_at=ago(days=3),
            deleted_at=ago(days=2),
        ),
        pod(
            4,
            None,
            [{"cpu_request": "9"}],
            created_at=ago(days=1),
            deleted_at=ago(days=2),
        ),
    ]
    rows = collect_rows(
        jobs.namespace_quota_audit(spark, tables(cluster_objects=objects))
    )
    audit = {row[:2]: row[2:] for row in rows}
    assert len(rows) == 10
    assert audit["a", "requests.cpu"] == (4, 4, 4.001, ago(days=3))
    assert audit["a", "count/pods"] == (20, 1, 2, None)
    assert audit["a", "limits.memory"] == (2**34, 0, 0, None)
    assert audit[None, "requests.cpu"] == (4, 0, 0, None)
