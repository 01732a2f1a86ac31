"""Entry points for security and compliance audits."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.clock import DEFAULT_AS_OF, to_utc
from opsflow.namespaces import APPLICATION_NAMESPACE
from opsflow.plans.security import (
    access,
    admission,
    audit,
    findings,
    network,
    quotas,
    runtime,
)
from opsflow.sources.tables import read_table, replace_table

# Default allowlist for the outbound destination review. These addresses are approved on any port.
APPROVED_ADDRESSES = ("10.4.0.10",)


def _read_security_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "security_events")


def _read_cluster_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_objects")


def detect_threats(
    spark: SparkSession,
    data_dir: str,
    namespace: str = APPLICATION_NAMESPACE,
    allowed_addresses: Sequence[str] = (),
) -> DataFrame:
    """Run the detection rules over kernel events and list every finding."""
    rules = runtime.get_detection_rules(namespace, allowed_addresses)
    return runtime.match_rules(_read_security_events(spark, data_dir), rules).distinct()


def outbound_destination_review(
    spark: SparkSession,
    data_dir: str,
    allowed_addresses: Sequence[str] = APPROVED_ADDRESSES,
) -> DataFrame:
    """List the destinations that backends connect to, flagging those that are not allowlisted."""
    return runtime.review_destinations(
        _read_security_events(spark, data_dir), allowed_addresses
    )


def technique_heatmap(
    spark: SparkSession, data_dir: str, namespace: str = APPLICATION_NAMESPACE
) -> DataFrame:
    """Count findings per attack technique and day."""
    rules = runtime.get_detection_rules(namespace)
    return runtime.count_findings_by_technique(
        _read_security_events(spark, data_dir), rules
    )


def lateral_movement_reach(
    spark: SparkSession, data_dir: str, namespace: str = APPLICATION_NAMESPACE
) -> DataFrame:
    """Find every pod reachable from a pod with a critical finding, along with its hop count."""
    return runtime.compute_blast_radius(
        _read_security_events(spark, data_dir), runtime.get_detection_rules(namespace)
    )


def enforcement_actions(
    spark: SparkSession,
    data_dir: str,
    namespace: str = APPLICATION_NAMESPACE,
    only_process_starts: bool = False,
    only_kills: bool = False,
) -> DataFrame:
    """Simulate enforcement (kill, observe or ignore) for each kernel event in a namespace."""
    actions = runtime.simulate_enforcement(
        _read_security_events(spark, data_dir), namespace
    )
    if only_process_starts:
        actions = actions.where(F.col("kind") == "exec")
    if only_kills:
        actions = actions.where(F.col("action") == "kill")
    return actions


def audit_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level at which the audit policy would log each API request."""
    return audit.assign_levels(_read_security_events(spark, data_dir))


def sensitive_audit_events(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, audit.AuditSearch] = audit.SENSITIVE_SEARCHES,
    limit: int | None = None,
) -> DataFrame:
    """Search the audit log, by default for secret access, role binding calls and pod exec calls."""
    return audit.search_entries(_read_security_events(spark, data_dir), searches, limit)


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the current roles allow each API request, and which binding grants it."""
    return access.audit_requests(
        _read_security_events(spark, data_dir), _read_cluster_objects(spark, data_dir)
    )


def privileged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the service accounts that hold cluster-wide roles."""
    return access.find_cluster_wide_accounts(_read_cluster_objects(spark, data_dir))


def network_flow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every observed connection against egress and ingress network policies."""
    return network.audit_connections(
        _read_security_events(spark, data_dir), _read_cluster_objects(spark, data_dir)
    )


def pod_policy_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an admission policy report for all live pods, honouring policy exceptions."""
    results = admission.scan_pods(
        _read_cluster_objects(spark, data_dir), admission.get_pod_policies()
    )
    return replace_table(results, output_dir, "policy_report")


def pod_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview default labels, requests and limits on workload pods, preserving existing values."""
    return admission.preview_pod_defaults(_read_cluster_objects(spark, data_dir))


def pod_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each live pod would be admitted after defaults are applied."""
    return admission.admit_pods(
        _read_cluster_objects(spark, data_dir), admission.get_pod_policies()
    )


def namespace_quota_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each namespace's current and peak usage, and when it exceeded the team quota."""
    return quotas.audit_quota(_read_cluster_objects(spark, data_dir))


def policy_exception_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Audit policy exceptions for overdue reviews and a missing ticket, approver or review date."""
    return admission.audit_exceptions(
        _read_cluster_objects(spark, data_dir), to_utc(as_of).date()
    )


def missing_namespace_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find namespaces missing a required default-deny policy or developer role binding."""
    return admission.find_missing_defaults(_read_cluster_objects(spark, data_dir))


def reported_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored policy reports into one list of failed results."""
    return findings.violations(_read_cluster_objects(spark, data_dir))


def violations_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank policies by their number of reported violations."""
    return findings.rank_policies(reported_violations(spark, data_dir))


def vulnerability_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail each image based on its latest vulnerability scan."""
    return findings.evaluate_image_scans(_read_cluster_objects(spark, data_dir))
