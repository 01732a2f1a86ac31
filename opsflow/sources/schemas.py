"""Explicit schemas for the input tables. Schema inference is never used."""

MAP_ENTRIES_TYPE = "array<struct<key string, value string>>"

RAW_CLAIMS = """
    id bigint, member_id string, amount decimal(10,2), description string, status string,
    created_at timestamp
"""

TRIAGE_CLAIMS = """
    claim_id bigint, member_id bigint, claim_date date, claim_type string,
    amount_eur decimal(10,2), description string, status string
"""

MEMBER_POLICIES = """
    member_id bigint, plan_type string, deductible_eur decimal(10,2),
    annual_limit_eur decimal(10,2), covered_services array<string>
"""

DECISIONS = """
    triage_id bigint, claim_id bigint, decision string, confidence decimal(4,3), reason string,
    model string, input_tokens int, output_tokens int, latency_ms int, created_at timestamp
"""

TRIAGE_TURNS = """
    claim_id bigint, turn int, stop_reason string, input_tokens int, output_tokens int,
    latency_ms int, reply string
"""

INBOUND_MESSAGES = """
    message_id bigint, channel string, received_at timestamp, reply_to bigint, body string
"""

METRIC_SAMPLES = "metric string, labels string, ts timestamp, value double"

POD_LOGS = "ts timestamp, namespace string, pod string, container string, app string, line string"

DB_SNAPSHOTS = """
    snapshot_id bigint, instance string, captured_at timestamp, max_connections int,
    statements array<struct<
        query string, calls bigint, row_count bigint, total_exec_time double,
        mean_exec_time double, min_exec_time double, max_exec_time double,
        stddev_exec_time double>>,
    sessions array<struct<
        pid int, datname string, usename string, application_name string, client_addr string,
        state string, state_change timestamp, query string>>,
    relations array<struct<
        schema_name string, table_name string, index_name string, bytes bigint, idx_scan bigint,
        idx_tup_read bigint, idx_tup_fetch bigint>>,
    replicas array<struct<client_addr string, sent_lsn bigint, replay_lsn bigint>>
"""

BILLING_EXPORT = f"""
    project_id string, partition_date date, usage_start timestamp, invoice_month string,
    sku string, cost decimal(18,6), labels {MAP_ENTRIES_TYPE}
"""

SECURITY_EVENTS = """
    event_id bigint, ts timestamp, namespace string,
    runtime struct<
        kind string, pod string, app string, container string, user_name string,
        proc_name string, exe_path string, file_path string, remote_ip string, remote_port int,
        protocol string, peer_namespace string, peer_pod string>,
    audit struct<
        resource_type string, principal string, user_groups array<string>, method_name string,
        resource_name string, api_group string, resource string, verb string, stage string>
"""

CLUSTER_OBJECTS = f"""
    uid bigint, kind string, namespace string, name string, created_at timestamp,
    deleted_at timestamp, labels {MAP_ENTRIES_TYPE}, annotations {MAP_ENTRIES_TYPE},
    pod struct<
        node string, deployment string,
        containers array<struct<
            name string, image string, run_as_non_root boolean, cpu_request string,
            memory_request string, cpu_limit string, memory_limit string>>,
        volumes array<struct<name string, host_path string>>>,
    price struct<cpu_hour decimal(18,6), gib_hour decimal(18,6)>,
    rules array<struct<api_groups array<string>, resources array<string>, verbs array<string>>>,
    binding struct<
        role_kind string, role_name string,
        subjects array<struct<kind string, namespace string, name string>>>,
    netpol struct<
        selector {MAP_ENTRIES_TYPE}, directions array<string>,
        allows array<struct<
            direction string, peer_namespace string, peer_selector {MAP_ENTRIES_TYPE}, port int,
            protocol string>>>,
    waiver struct<policies array<string>, selector {MAP_ENTRIES_TYPE}>,
    results array<struct<
        policy string, rule string, result string, message string,
        resources array<struct<name string>>>>,
    scan struct<
        image string,
        findings array<struct<
            finding_id string, package string, severity string, fixed_version string>>>,
    canary struct<deployment string, release string, weight int>
"""

EMPLOYERS = "employer_id bigint, name string, segment string"

ENROLMENTS = """
    enrolment_id bigint, member_id bigint, employer_id bigint, start_date date, end_date date,
    monthly_premium_eur decimal(10,2)
"""

LOG_DELIVERIES = """
    ts timestamp, namespace string, pod string, container string, line string, batch_no int
"""

SCHEMAS_BY_TABLE = {
    "raw_claims": RAW_CLAIMS,
    "triage_claims": TRIAGE_CLAIMS,
    "member_policies": MEMBER_POLICIES,
    "decisions": DECISIONS,
    "triage_turns": TRIAGE_TURNS,
    "inbound_messages": INBOUND_MESSAGES,
    "metric_samples": METRIC_SAMPLES,
    "pod_logs": POD_LOGS,
    "db_snapshots": DB_SNAPSHOTS,
    "billing_export": BILLING_EXPORT,
    "security_events": SECURITY_EVENTS,
    "cluster_objects": CLUSTER_OBJECTS,
    "employers": EMPLOYERS,
    "enrolments": ENROLMENTS,
    "log_deliveries": LOG_DELIVERIES,
}
