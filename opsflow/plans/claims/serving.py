"""Serving queries for the claims application. They run on stored rows without cleaning."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.times import instant
from opsflow.operators.joins import join_on
from opsflow.operators.ranking import top_k_per_group, top_k_rows
from opsflow.operators.tagging import tag_matches

_MAX_BROADCAST_MEMBERS = 100_000
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def _order_newest_first() -> list[Column]:
    tiebreakers = ("id", "member_id", "amount", "status", "description")
    return [F.desc_nulls_last("created_at"), *map(F.asc_nulls_last, tiebreakers)]


def _filter_recent_claims(claims: DataFrame, as_of: datetime, days: int) -> DataFrame:
    return claims.where(F.col("created_at") > instant(as_of - timedelta(days=days)))


def get_latest_claims(claims: DataFrame, k: int) -> DataFrame:
    """Return the latest ``k`` claims, with their rank in ``position``."""
    return top_k_rows(claims, _order_newest_first(), k)


def backlog(claims: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return pending claims from the last ``days`` days, newest first."""
    pending = _filter_recent_claims(claims, as_of, days).where(
        F.col("status") == "pending"
    )
    # Break ties by input partition ID to avoid sort skew when a bulk load shares one timestamp.
    return (
        pending.select("id", "member_id", "amount", "created_at")
        .withColumn("origin", F.spark_partition_id())
        .orderBy(F.desc("created_at"), "origin")
        .drop("origin")
    )


def summarize_by_status(claims: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Aggregate claim count and total amount by status over the last ``days`` days."""
    total_amount = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")
    return (
        _filter_recent_claims(claims, as_of, days)
        .groupBy("status")
        .agg(F.count("*").alias("claim_count"), total_amount.alias("total_amount"))
    )


def build_member_claim_lists(
    claims: DataFrame, all_limit: int, pending_limit: int
) -> DataFrame:
    """List each member's latest claims and latest pending claims in one scan and one shuffle."""
    list_filters = {"all": F.lit(True), "pending": F.col("status") == "pending"}
    tagged = tag_matches(
        claims.where(F.col("member_id").isNotNull()), list_filters, "list_name"
    )
    list_limit = F.when(F.col("list_name") == "all", all_limit).otherwise(pending_limit)
    group_keys = ["member_id", "list_name"]
    return (
        top_k_per_group(
            tagged, group_keys, _order_newest_first(), max(all_limit, pending_limit)
        )
        .where(F.col("position") <= list_limit)
        .select(
            *group_keys,
            "position",
            "id",
            "amount",
            "description",
            "status",
            "created_at",
        )
    )


def get_most_active_members(
    claims: DataFrame, as_of: datetime, days: int, k: int
) -> DataFrame:
    """Return the top ``k`` members by claim count over the last ``days`` days."""
    members = (
        _filter_recent_claims(claims, as_of, days)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count("*").alias("recent_claims"))
        .orderBy(F.desc("recent_claims"), "member_id")
        .limit(k)
    )
    return F.broadcast(members) if k <= _MAX_BROADCAST_MEMBERS else members


def build_json_histories(
    claims: DataFrame, members: DataFrame, max_claims: int
) -> DataFrame:
    """Return ``members`` with the IDs and a JSON array of their latest ``max_claims`` claims."""
    member_claims = join_on(claims, members, ["member_id"])
    ranked_claim = F.struct("position", F.struct(*claims.columns).alias("claim"))
    histories = (
        top_k_per_group(member_claims, ["member_id"], _order_newest_first(), max_claims)
        .groupBy(*members.columns)
        .agg(F.sort_array(F.collect_list(ranked_claim))["claim"].alias("history"))
    )
    return histories.select(
        *members.columns,
        F.col("history.id").alias("claim_ids"),
        F.to_json("history", _JSON_OPTIONS).alias("claims_json"),
    )
