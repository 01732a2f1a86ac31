"""Rule-based threat detection on a stream of kernel events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from opsflow.functions.times import to_interval_string
from opsflow.plans.security.runtime import DetectionRule, match_rules
from opsflow.sources.keyed import KeyedTable, partition_by_day
from opsflow.sources.scratch import materialized
from opsflow.streaming.job import MergingJob, StreamingJob

_FINDINGS_SCHEMA = """
    event_id bigint, rule string, priority string, ts timestamp, namespace string, pod string,
    message string
"""


class ThreatStream(MergingJob):
    """Stores each finding exactly once, even for duplicate or arbitrarily late events."""

    def __init__(self, spark: SparkSession, root: str, rules: Sequence[DetectionRule]):
        super().__init__(spark, root)
        self.rules = rules
        # Duplicate events share a timestamp, so deduplication only scans that day's partition.
        key_columns = ["ts", "event_id", "rule"]
        self._findings = KeyedTable(
            spark,
            f"{root}/findings",
            _FINDINGS_SCHEMA,
            key_columns,
            partition_by_day("ts"),
        )

    def merge(self, batch: DataFrame, commit_name: str) -> None:
        with materialized(match_rules(batch, self.rules).distinct()) as findings:
            self._findings.upsert(self._findings.unseen(findings), commit_name)

    def read(self) -> DataFrame:
        """Return all stored findings."""
        return self._findings.read()


class LowLatencyThreatStream(StreamingJob):
    """Appends findings with lower latency by deduplicating in state instead of by table lookup.

    Events delayed by more than ``lateness`` may be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Sequence[DetectionRule],
        lateness: timedelta,
    ):
        super().__init__(spark, root)
        self.rules = rules
        self.lateness = lateness

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        findings = match_rules(stream, self.rules).withWatermark(
            "ts", to_interval_string(self.lateness)
        )
        deduplicated = findings.dropDuplicatesWithinWatermark(["event_id", "rule"])
        return deduplicated.writeStream.format("parquet").option(
            "path", f"{self.root}/findings"
        )

    def read(self) -> DataFrame:
        """Return all stored findings."""
        return self.spark.read.schema(_FINDINGS_SCHEMA).parquet(f"{self.root}/findings")
