"""Entry points for streaming jobs.

Each job reads files from ``inbox`` and stores its tables and checkpoint in ``output_dir``, which
must be dedicated to that job. It processes the files added since its last run and returns its
output table. With ``follow``, it keeps running until stopped.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from opsflow.clock import DEFAULT_AS_OF
from opsflow.namespaces import APPLICATION_NAMESPACE
from opsflow.plans.alerts.rules import get_infrastructure_gauge_rules
from opsflow.plans.security.runtime import get_detection_rules
from opsflow.streaming.alert_states import AlertStateStream
from opsflow.streaming.claim_events import ClaimEventRouter, ClaimTriageStream
from opsflow.streaming.fraud_signals import MEMBER_PARTITIONS, FraudSignalStream
from opsflow.streaming.job import read_stream
from opsflow.streaming.log_ingest import LogIngest, tail_files
from opsflow.streaming.log_rates import ClosedErrorWindowStream, ErrorRateStream
from opsflow.streaming.threats import ThreatStream, LowLatencyThreatStream


def route_claim_events(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    data_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Route invalid claim events to a dead-letter store."""
    job = ClaimEventRouter(spark, output_dir, data_dir)
    job.run(read_stream(spark, inbox, "inbound_messages"), follow)
    return job.read_dead_letters()


def triage_claim_events(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    data_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Publish one rule-based decision per submitted claim and dead-letter invalid events."""
    job = ClaimTriageStream(spark, output_dir, data_dir)
    job.run(read_stream(spark, inbox, "inbound_messages"), follow)
    return job.decisions.read()


def track_fraud_signals(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    follow: bool = False,
    member_partitions: int = MEMBER_PARTITIONS,
) -> DataFrame:
    """Update member fraud signals. Running with a later ``as_of`` advances the window."""
    job = FraudSignalStream(
        spark, output_dir, as_of, member_partitions=member_partitions
    )
    claims = read_stream(spark, inbox, "raw_claims")
    job.run(claims)
    job.advance(as_of)
    if follow:
        job.run(claims, follow)
    return job.signals.read()


def track_error_rates(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    lateness: timedelta | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update sliding-window error rates per pod. With ``lateness``, append only closed windows."""
    if lateness is None:
        job = ErrorRateStream(spark, output_dir)
    else:
        job = ClosedErrorWindowStream(spark, output_dir, lateness)
    job.run(read_stream(spark, inbox, "pod_logs"), follow)
    return job.read()


def track_alert_states(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    follow: bool = False,
) -> DataFrame:
    """Evaluate infrastructure threshold alerts on incoming metric samples."""
    job = AlertStateStream(spark, output_dir, get_infrastructure_gauge_rules())
    job.run(read_stream(spark, inbox, "metric_samples"), follow)
    return job.read(as_of)


def track_threats(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    namespace: str = APPLICATION_NAMESPACE,
    lateness: timedelta | None = None,
    follow: bool = False,
    allowed_addresses: Sequence[str] = (),
) -> DataFrame:
    """Run detection rules on incoming kernel events. By default, late events are never dropped."""
    rules = get_detection_rules(namespace, allowed_addresses)
    if lateness is None:
        job = ThreatStream(spark, output_dir, rules)
    else:
        job = LowLatencyThreatStream(spark, output_dir, rules, lateness)
    job.run(read_stream(spark, inbox, "security_events"), follow)
    return job.read()


def ingest_log_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    data_dir: str,
    follow: bool = False,
) -> DataFrame:
    """Append lines from incoming container log files to a table, enriched with pod metadata."""
    job = LogIngest(spark, output_dir, data_dir)
    job.run(tail_files(spark, inbox), follow)
    return job.logs.read()
