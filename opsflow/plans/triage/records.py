"""Output tables for triage runs. Writes are idempotent across restarts with the same run ID."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.clock import to_utc
from opsflow.functions.times import instant
from opsflow.plans.triage.context import select_claims_for_triage
from opsflow.plans.triage.live import STORED_TURNS_SCHEMA
from opsflow.plans.triage.usage import GaugeTable
from opsflow.sources.commits import AppendTable, Commit

DECISION_LOG_SCHEMA = """
    triage_id bigint, claim_id bigint, decision string, confidence decimal(4,3), reason string,
    model string, input_tokens bigint, output_tokens bigint, latency_ms bigint, created_at timestamp
"""
QUARANTINE_SCHEMA = """
    claim_id bigint, error string, input_tokens bigint, output_tokens bigint, latency_ms bigint,
    created_at timestamp
"""


@dataclass(frozen=True)
class TriageRun:
    """A run of one scorer over pending or specified claims at a given ``as_of`` time."""

    scorer: str
    as_of: datetime
    claim_ids: Sequence[int] | None = None
    skip_decided: bool = False

    @property
    def id(self) -> str:
        """Deterministic run ID, stable across restarts."""
        sorted_claim_ids = (
            None if self.claim_ids is None else sorted(set(self.claim_ids))
        )
        digest = hashlib.sha256(
            repr((self.scorer, sorted_claim_ids)).encode()
        ).hexdigest()
        return f"{to_utc(self.as_of):%Y%m%dT%H%M%S}-{digest[:16]}"


class TriageRecords:
    """The decision log, usage gauges and quarantine table stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.decisions = AppendTable(spark, f"{root}/decisions", DECISION_LOG_SCHEMA)
        self.set_aside = AppendTable(
            spark, f"{root}/claims_set_aside", QUARANTINE_SCHEMA
        )
        self.gauges = GaugeTable(spark, f"{root}/usage_gauges")

    def due(self, claims: DataFrame, run: TriageRun) -> DataFrame:
        """Return the claims a run must triage. Its own logged decisions don't affect the result."""
        target_claims = select_claims_for_triage(claims, run.claim_ids)
        if not run.skip_decided:
            return target_claims
        first_run_commit = next((commit.name for commit in self._appends_of(run)), None)
        decided_ids = (
            self.decisions.read(before=first_run_commit).select("claim_id").distinct()
        )
        return target_claims.join(decided_ids, "claim_id", "left_anti")

    def model_turns(self, run: TriageRun) -> AppendTable:
        """Return the table that stores a run's live model calls."""
        return AppendTable(
            self.spark, f"{self.root}/model_turns/{run.id}", STORED_TURNS_SCHEMA
        )

    def append_decisions(
        self, decisions: DataFrame, run: TriageRun, attempt: int = 0
    ) -> None:
        """Append decisions the run has not yet logged, assigning IDs above the current maximum."""
        commit_dirs = [commit.folder for commit in self._appends_of(run)]
        logged_decisions = self.decisions.log.scan(commit_dirs, self.decisions.schema)
        max_id = (
            self.decisions.read().agg(F.coalesce(F.max("triage_id"), F.lit(0))).scalar()
        )
        metadata_cols = {
            "triage_id": max_id + 1 + F.monotonically_increasing_id(),
            "model": F.lit(run.scorer),
            "created_at": instant(run.as_of),
        }
        new_decisions = decisions.join(logged_decisions, "claim_id", "left_anti")
        self.decisions.append(
            new_decisions.withColumns(metadata_cols), f"{run.id}-{attempt}"
        )

    def record(self, outcomes: DataFrame, run: TriageRun, attempt: int = 0) -> None:
        """Log an attempt's decisions, update the usage gauges and quarantine claims with errors."""
        commit_name = f"{run.id}-{attempt}"
        has_error = F.col("error").isNotNull()
        self.append_decisions(outcomes.where(~has_error), run, attempt)
        for commit in self._appends_of(run):
            logged_decisions = self.decisions.log.scan(
                [commit.folder], self.decisions.schema
            )
            self.gauges.push(logged_decisions, commit.name)
        failed_claims = outcomes.where(has_error).withColumn(
            "created_at", instant(run.as_of)
        )
        self.set_aside.append(failed_claims, commit_name)

    def _appends_of(self, run: TriageRun) -> list[Commit]:
        return [c for c in self.decisions.log.commits() if c.name.startswith(run.id)]
