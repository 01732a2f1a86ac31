"""Incident reporting from alert webhooks: evidence, model hypotheses and chat messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions import json
from opsflow.functions.labels import label, series_of
from opsflow.functions.logic import lookup_value
from opsflow.functions.text import default_if_empty, strip_code_fence
from opsflow.operators.asof import (
    build_validity_intervals,
    filter_to_lookback_range,
    get_latest_records,
    join_intervals_as_of,
)
from opsflow.operators.joins import join_on
from opsflow.plans.logs.search import ERROR_WORDS, LineSearch
from opsflow.plans.metrics import resources
from opsflow.sources.tables import get_channel_messages

WEBHOOK_CHANNEL = "alerts.webhook"
REPLY_CHANNEL = "oncall.reply"

# Limits on the evidence shown to the on-call engineer.
EVIDENCE_ALERTS = 5
EVIDENCE_LINES = 20
EVIDENCE_LOOKBACK = timedelta(minutes=10)

# Fallback values for a hypothesis that cannot be parsed.
DEFAULT_SEVERITY = "medium"
FALLBACK_SUMMARY_LENGTH = 200
FALLBACK_SUMMARY = "No structured response"
FALLBACK_CAUSE = "See summary — model returned unstructured output"
FALLBACK_ACTIONS = ["Review raw model output", "Investigate manually"]

# Chat message template and its leading emoji for each severity.
REPORT_TEMPLATE = """\
%s *On-call Alert Investigation*

*Summary:* %s
*Likely cause:* %s

*Evidence:*
%s

*Recommended actions:*
%s"""
SEVERITY_MARKERS = {
    "low": ":white_circle:",
    "medium": ":yellow_circle:",
    "high": ":orange_circle:",
    "critical": ":red_circle:",
}
DEFAULT_SEVERITY_MARKER = ":warning:"


def parse_webhooks(messages: DataFrame) -> DataFrame:
    """Parse each webhook's alert fields, keeping the raw ``body`` if it is not ``readable``."""
    is_parsed = F.col("doc").isNotNull()
    alert_name = F.coalesce(
        json.string_at("doc", "commonLabels.alertname"), F.lit("UnknownAlert")
    )
    first_alerts = F.slice(json.array_at("doc", "alerts"), 1, EVIDENCE_ALERTS)
    return json.with_json_object(
        get_channel_messages(messages, WEBHOOK_CHANNEL), "body"
    ).select(
        "message_id",
        "received_at",
        is_parsed.alias("readable"),
        alert_name.alias("alert_name"),
        json.string_at("doc", "commonLabels.namespace").alias("namespace"),
        json.extract_strings(first_alerts, "pod").alias("pods"),
        F.when(~is_parsed, F.col("body")).alias("body"),
    )


def parse_hypotheses(replies: DataFrame) -> DataFrame:
    """Replace each reply's ``body`` with its hypothesis fields, or fallbacks if parsing fails."""
    body = F.col("body")
    embedded_json = F.regexp_extract(body, r"(?s)\A[^{]++(\{.*\})", 1)
    candidates = replies.withColumn(
        "body", strip_code_fence(F.coalesce(body, F.lit("")))
    ).withColumn("body", F.coalesce(F.nullif(embedded_json, F.lit("")), body))

    def get_string(path: str, default: str) -> Column:
        return F.coalesce(json.string_at("doc", path), F.lit(default))

    def get_string_array(path: str) -> Column:
        return json.extract_strings(json.array_at("doc", path))

    is_structured = F.col("doc").isNotNull()
    fallback_summary = default_if_empty(
        F.substring(body, 1, FALLBACK_SUMMARY_LENGTH), FALLBACK_SUMMARY
    )
    actions = F.when(is_structured, get_string_array("recommended_actions")).otherwise(
        F.lit(FALLBACK_ACTIONS)
    )
    fields = {
        "structured": is_structured,
        "summary": F.when(is_structured, get_string("summary", "")).otherwise(
            fallback_summary
        ),
        "likely_cause": F.when(is_structured, get_string("likely_cause", "")).otherwise(
            FALLBACK_CAUSE
        ),
        "severity": get_string("severity", DEFAULT_SEVERITY),
        "evidence": get_string_array("evidence"),
        "recommended_actions": actions,
    }
    return (
        json.with_json_object(candidates, "body")
        .withColumns(fields)
        .drop("body", "doc")
    )


def _format_bullets(items_col: str) -> Column:
    return F.array_join(
        F.transform(items_col, lambda item: F.format_string("  • `%s`", item)), "\n"
    )


def build_incident_reports(webhooks: DataFrame, messages: DataFrame) -> DataFrame:
    """Build a chat message for each valid webhook from its first reply, if any."""
    first_replies = (
        messages.where(
            (F.col("channel") == REPLY_CHANNEL) & F.col("reply_to").isNotNull()
        )
        .groupBy("reply_to")
        .agg(
            F.min("message_id").alias("reply_id"),
            F.min_by("body", "message_id").alias("body"),
        )
    )
    report = F.format_string(
        REPORT_TEMPLATE,
        F.coalesce(
            lookup_value("severity", SEVERITY_MARKERS), F.lit(DEFAULT_SEVERITY_MARKER)
        ),
        "summary",
        "likely_cause",
        _format_bullets("evidence"),
        _format_bullets("recommended_actions"),
    )
    reports = parse_hypotheses(first_replies).select(
        F.col("reply_to").alias("message_id"),
        "reply_id",
        "severity",
        report.alias("report"),
    )
    alerts = webhooks.where("readable").select("message_id", "alert_name")
    return alerts.join(reports, "message_id", "left")


def gather_evidence(
    webhooks: DataFrame, logs: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return each valid webhook's pods, latest error logs, memory and restarts as of receipt."""
    alerts = webhooks.where("readable").withColumnRenamed("received_at", "at")
    error_logs = logs.where(LineSearch(any_of=ERROR_WORDS).condition())
    latest_errors = get_latest_records(
        alerts, error_logs, ["namespace"], "line", EVIDENCE_LOOKBACK, EVIDENCE_LINES
    )
    return (
        join_on(alerts, latest_errors, ["namespace", "at"], "left")
        .join(_aggregate_pod_metrics(alerts, samples), "message_id", "left")
        .select(
            "message_id",
            "alert_name",
            "namespace",
            "pods",
            F.coalesce("latest", F.array()).alias("log_lines"),
            "memory_bytes",
            "restarts",
        )
    )


def _aggregate_pod_metrics(alerts: DataFrame, samples: DataFrame) -> DataFrame:
    metrics = {
        "memory_bytes": resources.CONTAINER_MEMORY,
        "restarts": resources.CONTAINER_RESTARTS,
    }
    keys = ["namespace", "pod"]
    pods = alerts.withColumn("pod", F.explode(F.array_distinct("pods")))
    container_samples = samples.where(
        series_of(*metrics.values()) & resources.is_container_series()
    )
    intervals = build_validity_intervals(
        filter_to_lookback_range(container_samples, alerts)
    ).withColumns({k: label(k) for k in keys})
    sums = [
        F.sum(F.when(series_of(m), F.col("value"))).alias(name)
        for name, m in metrics.items()
    ]
    pod_totals = (
        join_intervals_as_of(pods, intervals, keys).groupBy(*keys, "at").agg(*sums)
    )
    return (
        join_on(pods, pod_totals, [*keys, "at"])
        .groupBy("message_id")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
