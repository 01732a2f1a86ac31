"""Incremental updates to member fraud signals from a stream of claims and corrections."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsflow.clock import to_utc
from opsflow.functions.times import instant
from opsflow.plans.claims import models
from opsflow.sources import files
from opsflow.sources.keyed import KeyedTable, partition_by_hash, partition_by_id_range
from opsflow.sources.scratch import materialized
from opsflow.streaming.job import MergingJob

MEMBER_PARTITIONS = 16

_COUNTED_CLAIMS_SCHEMA = """
    claim_id bigint, created_at_ts timestamp, claim_amount decimal(18,2), member_id string,
    status string
"""
_SIGNALS_SCHEMA = """
    member_id string, total_claims_30d bigint, total_amount_30d decimal(28,2),
    avg_amount_30d double, pending_count bigint, is_flagged boolean
"""
_TOTAL_COLUMNS = ("total_claims_30d", "total_amount_30d", "pending_count")


class FraudSignalStream(MergingJob):
    """Upserts ``signals`` for the members affected by each batch of raw claims.

    A newer version of a claim retracts the stored version, even if it belonged to another member.
    Member totals are updated from these deltas without rereading their other claims.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: date | datetime,
        limits: models.FraudThresholds = models.FRAUD_THRESHOLDS,
        member_partitions: int = MEMBER_PARTITIONS,
    ):
        """``as_of`` sets the window for a new table; use :meth:`advance` for an existing one.

        Set ``member_partitions`` once, targeting about a million active members per partition.
        """
        super().__init__(spark, root)
        self.limits = limits
        partition_expr = partition_by_hash("member_id", member_partitions)
        self.signals = KeyedTable(
            spark, f"{root}/signals", _SIGNALS_SCHEMA, ["member_id"], partition_expr
        )
        self._claims = KeyedTable(
            spark,
            f"{root}/counted_claims",
            _COUNTED_CLAIMS_SCHEMA,
            ["claim_id"],
            partition_by_id_range("claim_id"),
        )
        saved_dates = files.child_names(spark, f"{root}/as_of")
        self.as_of = (
            date.fromisoformat(saved_dates[-1]) if saved_dates else to_utc(as_of).date()
        )

    def start(self, stream: DataFrame, follow: bool = True) -> StreamingQuery:
        self._move_to(self.as_of)
        return super().start(stream, follow)

    def merge(self, batch: DataFrame, commit_name: str) -> None:
        recent_claims = models.filter_to_signal_window(
            models.stage_claims(batch), self.as_of, self.limits
        )
        order_columns = [
            column
            for column in models.DEDUP_ORDER_COLUMNS
            if column in recent_claims.columns
        ]
        with (
            materialized(models.deduplicate_claims(recent_claims)) as deduplicated,
            materialized(
                self._claims.outranking(deduplicated, order_columns)
            ) as updates,
        ):
            superseded = updates.where(F.col("stored").isNotNull()).select("stored.*")
            # Update signals first: a retry computes the same deltas until the claims are stored.
            self._adjust(updates.drop("stored"), superseded, commit_name)
            self._claims.upsert(updates, commit_name)

    def advance(self, as_of: date | datetime) -> None:
        """Advance the window. Call only after a completed run, never with a batch unfinished."""
        as_of_date = to_utc(as_of).date()
        if as_of_date < self.as_of:
            raise ValueError(f"these signals have already moved on to {self.as_of}")
        if as_of_date > self.as_of:
            self._move_to(as_of_date)

    def _move_to(self, as_of_date: date) -> None:
        """Persist the as-of date and retract expired claims, resuming any interrupted attempt."""
        files.write_text(self.spark, f"{self.root}/as_of/{as_of_date}")
        self.as_of = as_of_date
        window_start = models.get_signal_window_start(as_of_date, self.limits)
        expired = self._claims.read().where(
            F.col("created_at_ts") < instant(window_start)
        )
        if not expired.isEmpty():
            self._adjust(expired.limit(0), expired, f"from-{window_start}")
            self._claims.upsert(expired, f"from-{window_start}", delete_if=F.lit(True))

    def _adjust(self, added: DataFrame, retracted: DataFrame, commit_name: str) -> None:
        changes = added.withColumn("sign", F.lit(1)).unionByName(
            retracted.withColumn("sign", F.lit(-1))
        )
        deltas = models.aggregate_member_totals(changes, weight=F.col("sign"))
        totals = self.signals.with_stored(deltas).withColumns(
            {
                column: F.col(column) + F.coalesce(f"stored.{column}", F.lit(0))
                for column in _TOTAL_COLUMNS
            }
        )
        self.signals.upsert(
            models.add_fraud_flag(totals, self.limits),
            commit_name,
            F.col("total_claims_30d") == 0,
        )
