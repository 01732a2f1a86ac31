"""Runtime threat detection, enforcement simulation and blast radius analysis on kernel events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import any_of, first_matching_key, is_not_in, lookup_value
from opsflow.functions.times import utc_date
from opsflow.namespaces import APPLICATION_NAMESPACE, SYSTEM_NAMESPACES
from opsflow.operators.graph import compute_shortest_hops
from opsflow.operators.tagging import tag_matches

# Detection matches shells by process name; enforcement matches them by executable path.
SHELL_NAMES = ("sh", "bash", "zsh", "dash", "fish", "tcsh", "ksh")
SHELL_PATHS = (
    "/bin/sh",
    "/bin/bash",
    "/bin/dash",
    "/bin/zsh",
    "/usr/bin/sh",
    "/usr/bin/bash",
    "/usr/bin/zsh",
)

# Credential file locations.
PASSWORD_FILE = "/etc/passwd"
SHADOW_FILE = "/etc/shadow"
TOKEN_DIR = "/run/secrets/kubernetes.io"

# Process allowlists for the two rules that detect reads of process environments.
APPLICATION_RUNTIMES = ("python3", "gunicorn", "node", "java")
PYTHON_RUNTIMES = ("python3", "gunicorn", "python")

# Ports that the backend is expected to connect to: database, cache, metrics, HTTPS and HTTP.
BACKEND_PORTS = (5432, 6379, 9090, 443, 80)


@dataclass(frozen=True)
class DetectionRule:
    """A per-event detection condition, optionally mapped to an attack technique and tactic."""

    name: str
    priority: str
    finding: str
    condition: Column
    technique: str | None = None
    tactic: str | None = None


def _is_credential_file(path: Column) -> Column:
    return path.isin(PASSWORD_FILE, SHADOW_FILE) | path.startswith(TOKEN_DIR)


def _is_backend_connection() -> Column:
    is_backend = F.col("runtime.container").isNotNull() & (
        F.col("runtime.app") == "backend"
    )
    return is_backend & (F.col("runtime.kind") == "connect")


def get_detection_rules(
    namespace: str = APPLICATION_NAMESPACE, allowed_addresses: Sequence[str] = ()
) -> list[DetectionRule]:
    """Return the detection rules for an application namespace and outbound address allowlist."""
    kind, process, path = (
        F.col(f"runtime.{name}") for name in ("kind", "proc_name", "file_path")
    )
    in_container = F.col("runtime.container").isNotNull()
    in_app_container = (F.col("namespace") == namespace) & in_container
    is_read = kind == "open_read"
    is_environ_read = in_app_container & is_read & path.like("/proc/%/environ")
    is_unexpected_address = is_not_in(F.col("runtime.remote_ip"), allowed_addresses)
    is_unexpected_port = is_not_in(F.col("runtime.remote_port"), BACKEND_PORTS)
    return [
        DetectionRule(
            "shell_spawned",
            "CRITICAL",
            "A shell was started in an application container",
            in_app_container & (kind == "exec") & process.isin(*SHELL_NAMES),
            "t1059",
            "execution",
        ),
        DetectionRule(
            "ptrace_attempt",
            "CRITICAL",
            "A process tried to trace another",
            in_app_container & (kind == "ptrace"),
            "t1055",
            "defense_evasion",
        ),
        DetectionRule(
            "sensitive_read",
            "ERROR",
            "A credential file was read in an application container",
            in_app_container & is_read & _is_credential_file(path),
            "t1003",
            "credential_access",
        ),
        DetectionRule(
            "environ_scraping",
            "ERROR",
            "A process environment was read by something other than an application runtime",
            is_environ_read & is_not_in(process, APPLICATION_RUNTIMES),
            "t1552",
            "credential_access",
        ),
        DetectionRule(
            "credential_access",
            "WARNING",
            "A process environment was read by something other than Python",
            is_environ_read & is_not_in(process, PYTHON_RUNTIMES),
        ),
        DetectionRule(
            "unexpected_outbound",
            "WARNING",
            "The backend connected to an unexpected port",
            _is_backend_connection() & is_unexpected_address & is_unexpected_port,
            "t1041",
            "exfiltration",
        ),
        DetectionRule(
            "shadow_read",
            "WARNING",
            "Password hashes were read",
            is_read
            & (path == SHADOW_FILE)
            & is_not_in(F.col("namespace"), SYSTEM_NAMESPACES),
        ),
    ]


def review_destinations(
    events: DataFrame, allowed_addresses: Sequence[str] = ()
) -> DataFrame:
    """Aggregate backend connections by remote address and port, flagging unexpected ones."""
    destination_cols = ["remote_ip", "remote_port"]
    verdict = first_matching_key(
        {
            "allowed_address": F.col("remote_ip").isin(list(allowed_addresses)),
            "allowed_port": F.col("remote_port").isin(*BACKEND_PORTS),
            "unexpected": F.lit(True),
        }
    )
    return (
        events.where(_is_backend_connection())
        .select(
            "event_id",
            "ts",
            "namespace",
            *[f"runtime.{c}" for c in ("pod", *destination_cols)],
        )
        .distinct()
        .groupBy(*destination_cols)
        .agg(
            F.count("*").alias("connections"),
            F.count_distinct(F.struct("namespace", "pod")).alias("pods"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
        .withColumn("verdict", verdict)
    )


def match_rules(events: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Return one row per event and matching rule, without deduplicating. Supports streaming."""
    details = [
        F.concat(F.lit(f"{name}="), F.col(f"runtime.{name}").cast("string"))
        for name in (
            "container",
            "user_name",
            "proc_name",
            "file_path",
            "remote_ip",
            "remote_port",
        )
    ]
    finding = lookup_value("rule", {rule.name: rule.finding for rule in rules})
    return tag_matches(
        events, {rule.name: rule.condition for rule in rules}, "rule"
    ).select(
        "event_id",
        "rule",
        lookup_value("rule", {rule.name: rule.priority for rule in rules}).alias(
            "priority"
        ),
        "ts",
        "namespace",
        "runtime.pod",
        F.concat_ws(", ", finding, *details).alias("message"),
    )


def count_findings_by_technique(
    events: DataFrame, rules: Sequence[DetectionRule]
) -> DataFrame:
    """Count distinct findings per attack technique and day."""
    mapped_rules = [rule for rule in rules if rule.technique]
    findings = (
        match_rules(events, mapped_rules).select("event_id", "rule", "ts").distinct()
    )
    return findings.groupBy(
        lookup_value(
            "rule", {rule.name: rule.technique for rule in mapped_rules}
        ).alias("technique"),
        utc_date("ts").alias("event_date"),
        lookup_value("rule", {rule.name: rule.tactic for rule in mapped_rules}).alias(
            "tactic"
        ),
    ).agg(F.count("*").alias("findings"))


def simulate_enforcement(events: DataFrame, namespace: str) -> DataFrame:
    """Label each kernel event in a namespace with its enforcement action: kill, observe or none."""
    kind = F.col("runtime.kind")
    path = F.col("runtime.file_path")
    is_shell_exec = (kind == "exec") & F.col("runtime.exe_path").isin(*SHELL_PATHS)
    is_environ_file = path.startswith("/proc") & path.endswith("/environ")
    is_file_open = kind.isin("open_read", "open_write")
    action = first_matching_key(
        {
            "kill": is_shell_exec | (kind == "ptrace"),
            "observe": is_file_open & (_is_credential_file(path) | is_environ_file),
            "none": F.lit(True),
        }
    )
    return (
        events.where((F.col("namespace") == namespace) & F.col("runtime").isNotNull())
        .select(
            "event_id",
            "ts",
            "runtime.pod",
            kind,
            "runtime.proc_name",
            action.alias("action"),
        )
        .distinct()
    )


def compute_blast_radius(
    events: DataFrame, rules: Sequence[DetectionRule]
) -> DataFrame:
    """Find pods reachable over observed connections from any pod with a critical finding."""

    def build_pod_key(namespace_col: str, pod_col: str) -> Column:
        pod_key = F.struct(
            F.col(namespace_col).alias("namespace"), F.col(pod_col).alias("pod")
        )
        return F.when(
            F.col(namespace_col).isNotNull() & F.col(pod_col).isNotNull(), pod_key
        )

    source_pod = build_pod_key("namespace", "runtime.pod")
    peer_pod = build_pod_key("runtime.peer_namespace", "runtime.peer_pod")
    is_critical = any_of(
        rule.condition for rule in rules if rule.priority == "CRITICAL"
    )
    seeds = events.where(is_critical).select(source_pod.alias("node")).dropna()
    connections = events.where(F.col("runtime.kind") == "connect")
    edges = connections.select(
        source_pod.alias("source"), peer_pod.alias("target")
    ).dropna()
    return compute_shortest_hops(seeds, edges).select("node.*", "hops")
