"""Entry points for alert and incident jobs. Output is for downstream consumers; nothing is sent.

When ``start`` or ``end`` is set, a replay returns the complete episodes that start in that range,
matching the results of a full-history run. Input too old to affect the result is skipped.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.clock import DEFAULT_AS_OF
from opsflow.operators.period import Period
from opsflow.plans.alerts import evaluation, incidents
from opsflow.plans.alerts import rules as rule_groups
from opsflow.plans.alerts.evaluation import AlertRule, AlertRoutes
from opsflow.sources.scratch import materialize, resolve_output_dir
from opsflow.sources.tables import (
    get_channel_messages,
    read_table,
    read_tables,
    replace_table,
)


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def workload_alerts(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Replay alerts for crash loops, high memory usage and backend outages."""
    rules = rule_groups.workload_rules()
    return evaluation.compute_episodes(
        rules, _samples(spark, data_dir), begun=Period(start, end)
    )


def secret_store_alerts(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Replay secret store alerts, including the absent-metrics alert."""
    rules = rule_groups.secret_store_rules()
    return evaluation.compute_episodes(
        rules, _samples(spark, data_dir), begun=Period(start, end)
    )


def data_platform_alerts(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Replay alerts for replica lag, batch jobs, backups and policy violations."""
    rules = rule_groups.data_platform_rules()
    return evaluation.compute_episodes(
        rules, _samples(spark, data_dir), begun=Period(start, end)
    )


def triage_guardrail_alerts(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Replay alerts for triage cost, rejection drift and circuit breaker trips."""
    rules = rule_groups.triage_guardrail_rules()
    decisions = read_table(spark, data_dir, "decisions")
    return evaluation.compute_episodes(
        rules, decisions=decisions, begun=Period(start, end)
    )


def alert_measurements(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return the firing and worst values of each alert fired between ``start`` and ``end``."""
    samples, decisions = read_tables(spark, data_dir, "metric_samples", "decisions")
    return evaluation.measure_fired_episodes(
        rule_groups.get_all_rules(), samples, decisions, Period(start, end)
    )


def alert_state_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    start: datetime | None = None,
) -> DataFrame:
    """Backfill the per-tick infrastructure alert states maintained by the streaming job.

    Ticks range from ``start`` through ``as_of``. Earlier samples are still read, since a state may
    have been active for any length of time.
    """
    rules = rule_groups.get_infrastructure_gauge_rules()
    history_period = Period(end=as_of)
    ticks = evaluation.evaluate_threshold_rules(
        history_period.of(_samples(spark, data_dir), "ts"), rules
    )
    return Period(start).of(evaluation.states(history_period.of(ticks), rules))


def alert_notifications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[AlertRule] | None = None,
    routes: AlertRoutes | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Evaluate alert rules, then write their history and the notifications for each receiver.

    When ``start`` or ``end`` is set, notifications cover alerts fired in that range, and the
    history also includes earlier episodes that could have fired within it.
    """
    rules = rule_groups.get_all_rules() if rules is None else rules
    root = resolve_output_dir(spark, output_dir)
    samples, decisions = read_tables(spark, data_dir, "metric_samples", "decisions")
    period = Period(start, end)
    lookback_period = period.looking_back(
        max((rule.hold for rule in rules), default=timedelta())
    )
    episodes = evaluation.compute_episodes(rules, samples, decisions, lookback_period)
    history = replace_table(episodes, root, "alert_history")
    notifications = evaluation.build_notifications(
        period.of(history, "fired_at"), rules, routes or AlertRoutes()
    )
    return replace_table(notifications, root, "alert_notifications", ["receiver"])


def parse_incident_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model's incident hypotheses into columns, with a fallback for invalid replies."""
    replies = get_channel_messages(
        read_table(spark, data_dir, "inbound_messages"), incidents.REPLY_CHANNEL
    )
    return incidents.parse_hypotheses(replies.select("message_id", "body"))


def oncall_incident_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one incident report per alert webhook and quarantine malformed webhooks."""
    root = resolve_output_dir(spark, output_dir)
    messages = read_table(spark, data_dir, "inbound_messages")
    webhooks = materialize(incidents.parse_webhooks(messages))
    malformed_webhooks = webhooks.where(~F.col("readable")).select(
        "message_id", "received_at", "body"
    )
    replace_table(malformed_webhooks, root, "unreadable_webhooks")
    return replace_table(
        incidents.build_incident_reports(webhooks, messages), root, "incidents"
    )


def incident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gather the pods, latest error logs, memory usage and restarts for each alert."""
    messages, logs, samples = read_tables(
        spark, data_dir, "inbound_messages", "pod_logs", "metric_samples"
    )
    return incidents.gather_evidence(
        materialize(incidents.parse_webhooks(messages)), logs, samples
    )
