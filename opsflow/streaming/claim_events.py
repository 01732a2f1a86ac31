"""Consumer for submitted-claim events: validation, dead-letter routing and rule-based triage."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions import json
from opsflow.functions.logic import first_matching_key, is_true
from opsflow.functions.text import is_full_match
from opsflow.functions.times import parse_iso_date
from opsflow.operators.joins import prefilter_by_keys, salted_join, union_all
from opsflow.plans.triage import context, rules
from opsflow.plans.triage.reports import SUBMITTED_CHANNEL
from opsflow.sources.commits import AppendTable
from opsflow.sources.keyed import KeyedTable, partition_by_day, partition_by_id_range
from opsflow.sources.scratch import materialized
from opsflow.sources.tables import get_channel_messages, read_table
from opsflow.streaming.job import MergingJob

MAX_DEAD_LETTERS = 10

_OUTPUT_SCHEMAS = {
    "accepted": "claim_id bigint",
    "dead_letters": "reason string, body string",
}
_DEAD_LETTER_DEPTH_SCHEMA = "batch string, depth bigint, alert boolean"
_HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_ZONED_TIME_PATTERN = (
    rf"T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})"
)

logger = logging.getLogger(__name__)


def _is_iso_timestamp(text: Column) -> Column:
    date_part = text.substr(1, 10)
    time_part = F.substr(text, F.lit(11))
    return parse_iso_date(date_part).isNotNull() & is_full_match(
        time_part, _ZONED_TIME_PATTERN
    )


def parse_events(events: DataFrame) -> DataFrame:
    """Extract each event's ``claim_id`` and add a rejection ``reason`` if its body is invalid."""
    has_valid_fields = is_true(
        F.col("claim_id").isNotNull()
        & json.integer_at("doc", "member_id").isNotNull()
        & json.number_at("doc", "amount").isNotNull()
        & _is_iso_timestamp(json.string_at("doc", "timestamp"))
    )
    rejection_reason = first_matching_key(
        {"malformed": F.col("doc").isNull(), "bad_field": ~has_valid_fields}
    )
    return (
        json.with_json_object(events, "body")
        .withColumn("claim_id", json.integer_at("doc", "claim_id"))
        .withColumn("reason", rejection_reason)
        .drop("doc")
    )


def check_claims_exist(parsed_events: DataFrame, claims: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on otherwise valid events that reference an unknown claim."""
    known_claims = prefilter_by_keys(claims, parsed_events, "claim_id").select(
        "claim_id", F.lit(True).alias("known")
    )
    unknown_claim_reason = F.when(F.col("known").isNull(), "unknown_claim")
    return (
        salted_join(
            parsed_events,
            known_claims,
            ["claim_id"],
            spread_by="message_id",
            how="left",
        )
        .withColumn("reason", F.coalesce("reason", unknown_claim_reason))
        .drop("known")
    )


class ClaimEventRouter(MergingJob):
    """Routes each event once to ``accepted`` or ``dead_letters`` and records dead-letter depth.

    The tables in ``data_dir`` are reloaded for every batch to pick up newly stored claims.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        data_dir: str,
        max_depth: int = MAX_DEAD_LETTERS,
    ):
        super().__init__(spark, root)
        self.data_dir = data_dir
        self.max_depth = max_depth
        # Duplicate messages share a timestamp, so deduplication only scans that day's partition.
        base_schema = "message_id bigint, received_at timestamp"
        key_columns = ["received_at", "message_id"]
        self.accepted, self.dead_letters = (
            KeyedTable(
                spark,
                f"{root}/{table_name}",
                f"{base_schema}, {extra_fields}",
                key_columns,
                partition_by_day("received_at"),
            )
            for table_name, extra_fields in _OUTPUT_SCHEMAS.items()
        )
        self.depths = AppendTable(spark, f"{root}/depths", _DEAD_LETTER_DEPTH_SCHEMA)

    def merge(self, batch: DataFrame, commit_name: str) -> None:
        claims = read_table(self.spark, self.data_dir, "triage_claims")
        incoming = get_channel_messages(batch, SUBMITTED_CHANNEL)
        keys = get_channel_messages(
            batch.select("channel", *self.accepted.key), SUBMITTED_CHANNEL
        )
        already_routed = union_all(
            output.lookup(keys) for output in (self.accepted, self.dead_letters)
        )
        with (
            materialized(
                parse_events(incoming.join(already_routed, "message_id", "anti"))
            ) as parsed_events,
            materialized(check_claims_exist(parsed_events, claims)) as events,
        ):
            accepted = events.where(F.col("reason").isNull())
            # Handle events before marking them as accepted, since a retry skips accepted events.
            self.handle(accepted, commit_name)
            self.accepted.upsert(accepted, commit_name)
            self.dead_letters.upsert(
                events.where(F.col("reason").isNotNull()), commit_name
            )
        self._record_depth(commit_name)

    def handle(self, accepted: DataFrame, commit_name: str) -> None:
        """Hook for further processing of a batch's accepted events. No-op by default."""

    def read_dead_letters(self) -> DataFrame:
        """Return the dead letters, with ``depth_alert`` set if the count exceeds ``max_depth``."""
        dead_letters = self.dead_letters.read()
        depth = dead_letters.agg(F.count("*")).scalar()
        return dead_letters.withColumn("depth_alert", depth > self.max_depth)

    def _record_depth(self, commit_name: str) -> None:
        if self.depths.log.find(commit_name):
            return
        depth = (
            int(self.depths.latest_note() or 0)
            + self.dead_letters.upserted(commit_name).count()
        )
        record = {"batch": commit_name, "depth": depth, "alert": depth > self.max_depth}
        depth_df = self.spark.range(0, 1, 1, 1).select(
            *[F.lit(v).alias(k) for k, v in record.items()]
        )
        self.depths.append(depth_df, commit_name, note=lambda _: str(depth))
        if record["alert"]:
            logger.warning(
                "%d claim events are waiting in the dead-letter store", depth
            )


class ClaimTriageStream(ClaimEventRouter):
    """Routes events and writes one row per accepted claim to ``decisions``, ignoring duplicates."""

    def __init__(self, spark: SparkSession, root: str, data_dir: str):
        super().__init__(spark, root, data_dir)
        self.decisions = KeyedTable(
            spark,
            f"{root}/decisions",
            "claim_id bigint, member_id bigint, decision string, reason string, message_id bigint",
            ["claim_id"],
            partition_by_id_range("claim_id"),
        )

    def handle(self, accepted: DataFrame, commit_name: str) -> None:
        claims = read_table(self.spark, self.data_dir, "triage_claims")
        policies = read_table(self.spark, self.data_dir, "member_policies")
        first_messages = accepted.groupBy("claim_id").agg(
            F.min("message_id").alias("message_id")
        )
        referenced_claims = prefilter_by_keys(claims, accepted, "claim_id")
        with materialized(
            self.decisions.unseen(first_messages).join(referenced_claims, "claim_id")
        ) as new_claims:
            decisions = rules.apply_triage_rules(
                context.build_claim_context(new_claims, claims, policies)
            )
            message_ids = new_claims.select("claim_id", "message_id")
            self.decisions.upsert(decisions.join(message_ids, "claim_id"), commit_name)
