"""Rule-based claim triage that runs without a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import first_matching_key, is_true, lookup_value

# Maps each reason code to its triage decision.
DECISION_BY_REASON = {
    "no_policy": "review",
    "not_covered": "reject",
    "over_limit": "review",
    "duplicate": "review",
    "covered": "approve",
}


def coverage_violations() -> dict[str, Column]:
    """Return the policy coverage violation conditions by reason code, most severe first."""
    return {
        "no_policy": ~F.col("policy_found"),
        "not_covered": ~is_true(
            F.array_contains("covered_services", F.col("claim_type"))
        ),
        "over_limit": is_true(F.col("amount_eur") > F.col("annual_limit_eur")),
    }


def _is_duplicate_claim(other: Column) -> Column:
    return (
        (other["claim_id"] != F.col("claim_id"))
        & (other["claim_date"] == F.col("claim_date"))
        & (other["claim_type"] == F.col("claim_type"))
        & (other["amount_eur"] == F.col("amount_eur"))
    )


def apply_triage_rules(claim_context: DataFrame) -> DataFrame:
    """Assign each claim a ``decision`` and ``reason`` from the first matching rule."""
    reason = first_matching_key(
        {
            **coverage_violations(),
            "duplicate": F.exists("recent_claims", _is_duplicate_claim),
            "covered": F.lit(True),
        }
    )
    decision = lookup_value("reason", DECISION_BY_REASON).alias("decision")
    return claim_context.withColumn("reason", reason).select(
        "claim_id", "member_id", decision, "reason"
    )


def to_outcomes(decisions: DataFrame) -> DataFrame:
    """Convert rule decisions to outcome records with a confidence of 1 and zero model usage."""
    zero_usage = dict.fromkeys(
        ("input_tokens", "output_tokens", "latency_ms"), F.lit(0)
    )
    return decisions.withColumns({"confidence": F.lit(1), **zero_usage})
