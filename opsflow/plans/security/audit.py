"""Assign audit policy levels to cluster API requests and search the log for sensitive calls."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import first_matching_key, lookup_value
from opsflow.operators.ranking import top_k_per_group
from opsflow.operators.tagging import tag_matches

# API verbs, resources and identities referenced by the audit policy.
READ_VERBS = ("get", "list", "watch")
WRITE_VERBS = ("create", "update", "patch", "delete")
POD_SESSION_RESOURCES = ("pods/exec", "pods/attach", "pods/portforward")
ACCESS_CONTROL_GROUP = "rbac.authorization.k8s.io"
ACCESS_CONTROL_RESOURCES = (
    "roles",
    "rolebindings",
    "clusterroles",
    "clusterrolebindings",
)
CONFIGURATION_RESOURCES = ("configmaps", "serviceaccounts")
SYSTEM_USERS = ("system:kube-proxy", "system:node")
NODE_GROUP = "system:nodes"


@dataclass(frozen=True)
class AuditSearch:
    """A regular expression search on one audit log field."""

    field: str
    pattern: str


SENSITIVE_SEARCHES = {
    "secret_reads": AuditSearch("method_name", r"(?s)secrets.*get"),
    "database_secret": AuditSearch("resource_name", r"secrets/database"),
    "role_binding_calls": AuditSearch("method_name", r"clusterrolebindings"),
    "pod_exec": AuditSearch(
        "method_name", r"\Aio\.k8s\.core\.v1\.pods\.exec\.create\z"
    ),
}


def get_audit_policy() -> list[tuple[str, Column]]:
    """Return the audit rules as ``(level, condition)`` pairs. The first matching rule applies."""
    resource = F.col("audit.resource")
    verb = F.col("audit.verb")
    is_core_api = F.col("audit.api_group") == ""
    is_rbac_api = F.col("audit.api_group") == ACCESS_CONTROL_GROUP
    is_read = verb.isin(*READ_VERBS)
    is_write = verb.isin(*WRITE_VERBS)
    return [
        (
            "RequestResponse",
            is_core_api & (resource == "secrets") & (is_read | is_write),
        ),
        ("Metadata", is_core_api & resource.isin(*POD_SESSION_RESOURCES)),
        ("RequestResponse", is_rbac_api & resource.isin(*ACCESS_CONTROL_RESOURCES)),
        ("Request", is_core_api & resource.isin(*CONFIGURATION_RESOURCES) & is_write),
        ("None", F.col("audit.principal").isin(*SYSTEM_USERS) & is_read),
        ("None", F.array_contains("audit.user_groups", NODE_GROUP) & is_read),
        ("None", F.col("audit.stage") == "RequestReceived"),
        ("Metadata", F.lit(True)),
    ]


def assign_levels(events: DataFrame) -> DataFrame:
    """Return the matching policy rule number and audit level for each API request."""
    numbered_rules = list(enumerate(get_audit_policy(), start=1))
    rule_number = first_matching_key(
        {number: condition for number, (_, condition) in numbered_rules}
    )
    return (
        events.where(F.col("audit").isNotNull())
        .select("event_id", rule_number.alias("rule_number"))
        .distinct()
        .withColumn(
            "level",
            lookup_value("rule_number", {n: level for n, (level, _) in numbered_rules}),
        )
    )


def search_entries(
    events: DataFrame, searches: Mapping[str, AuditSearch], limit: int | None = None
) -> DataFrame:
    """Return one row per search and matching entry, optionally the latest ``limit`` per search."""
    conditions = {
        name: F.col("audit")[s.field].rlike(s.pattern) for name, s in searches.items()
    }
    entries = events.where(F.col("audit.resource_type") == "k8s_cluster")
    audit_cols = ("audit.principal", "audit.method_name", "audit.resource_name")
    matches = (
        tag_matches(entries, conditions, "search_name")
        .select("search_name", "event_id", "ts", *audit_cols)
        .distinct()
    )
    if limit is None:
        return matches
    order_by = [F.desc("ts"), F.desc("event_id")]
    return top_k_per_group(matches, ["search_name"], order_by, limit).drop("position")
