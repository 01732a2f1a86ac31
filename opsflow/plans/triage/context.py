"""Build the scoring context for claims, using joins instead of a service's per-claim lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import is_true
from opsflow.functions.text import strip
from opsflow.operators.joins import prefilter_by_keys, salted_join
from opsflow.operators.ranking import top_k_per_group

MAX_DESCRIPTION_LENGTH = 500
HISTORY_LENGTH = 10

# Matches possible prompt injection phrases in member-supplied text.
PROMPT_INJECTION_PATTERN = (
    r"(?iu)(?:ignore|forget|disregard)[^\n]{0,30}(?:instruction|prompt|above)"
)

_CLAIM_COLUMNS = ("claim_id", "member_id", "claim_date", "claim_type", "amount_eur")


def _truncate_description() -> Column:
    return F.substring(F.coalesce("description", F.lit("")), 1, MAX_DESCRIPTION_LENGTH)


def sanitize_description() -> Column:
    """Truncate the claim description for model input and remove prompt injection phrases."""
    return strip(
        F.regexp_replace(_truncate_description(), PROMPT_INJECTION_PATTERN, "")
    ).alias("description")


def sanitize_claims(claims: DataFrame) -> DataFrame:
    """Return each claim's sanitized description, truncation flag and count of removed spans."""
    return claims.select(
        "claim_id",
        sanitize_description(),
        is_true(F.length("description") > MAX_DESCRIPTION_LENGTH).alias("truncated"),
        F.regexp_count(_truncate_description(), F.lit(PROMPT_INJECTION_PATTERN)).alias(
            "spans_removed"
        ),
    )


def select_claims_for_triage(
    claims: DataFrame, claim_ids: Sequence[int] | None = None
) -> DataFrame:
    """Select pending claims or, if ``claim_ids`` is given, those claims regardless of status."""
    if claim_ids is None:
        return claims.where(F.col("status") == "pending")
    return claims.where(F.col("claim_id").isin(list(claim_ids)))


def with_claim_details(df: DataFrame, claims: DataFrame) -> DataFrame:
    """Left join claim details and a ``claim_found`` flag onto distinct ``claim_id`` rows."""
    claim_details = claims.select(
        F.lit(True).alias("claim_found"),
        *_CLAIM_COLUMNS,
        sanitize_description(),
        "status"
    )
    return df.join(claim_details, "claim_id", "left").fillna(False, ["claim_found"])


def _select_policy_coverage(policies: DataFrame) -> DataFrame:
    return policies.select(
        "member_id",
        F.lit(True).alias("policy_found"),
        "plan_type",
        "deductible_eur",
        "annual_limit_eur",
        F.coalesce("covered_services", F.array()).alias("covered_services"),
    )


def _build_member_histories(claims: DataFrame) -> DataFrame:
    sort_order = [F.desc("claim_date"), F.asc("claim_id")]
    claim = F.struct(
        "claim_id", "claim_date", "claim_type", "amount_eur", "status"
    ).alias("claim")
    sorted_claims = F.sort_array(F.collect_list(F.struct("position", claim)))["claim"]
    return (
        top_k_per_group(claims, ["member_id"], sort_order, HISTORY_LENGTH)
        .groupBy("member_id")
        .agg(sorted_claims.alias("recent_claims"))
    )


def _join_on_member(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Left join on ``member_id``, salted because pooled accounts can heavily skew the key."""
    joined = salted_join(
        claims, members, ["member_id"], spread_by="claim_id", how="left"
    )
    return joined.fillna(False, ["policy_found"])


def with_policy(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add the member's policy and a ``policy_found`` flag to each claim."""
    return _join_on_member(claims, _select_policy_coverage(policies))


def build_claim_context(
    target_claims: DataFrame, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Enrich a subset of ``claims`` with sanitized text, policy and the member's recent claims."""
    member_claims = prefilter_by_keys(claims, target_claims, "member_id")
    members = _build_member_histories(member_claims).join(
        _select_policy_coverage(policies), "member_id", "left"
    )
    member_context = members.select(
        *_select_policy_coverage(policies).columns, "recent_claims"
    )
    return _join_on_member(
        target_claims.select(*_CLAIM_COLUMNS, sanitize_description()), member_context
    )
