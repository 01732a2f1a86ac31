"""Derive decisions from model turns: budget circuit breaker, JSON parsing, confidence threshold."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions import json
from opsflow.functions.logic import first_matching_key, is_true
from opsflow.functions.text import strip_code_fence
from opsflow.operators.ranking import top_k_per_group
from opsflow.plans.triage.usage import USAGE_COLUMNS, cost_usd

DECISIONS = ("approve", "review", "reject")
MIN_CONFIDENCE = 0.75

# Reasons stored when a guardrail overrides the decision.
CIRCUIT_BREAKER_REASON = "circuit breaker trip — routed to manual review"
LOW_CONFIDENCE_REASON = "[confidence gate] original=%s — %s"


@dataclass(frozen=True)
class Budget:
    """Per-claim turn and token limits. Checked before each turn, so the last turn can overshoot."""

    turns: int = 6
    tokens: int = 8000


DEFAULT_BUDGET = Budget()


def replay_turns(turns: DataFrame, budget: Budget = DEFAULT_BUDGET) -> DataFrame:
    """Replay each claim's turns and classify it as ``answered``, ``tripped`` or ``unfinished``.

    Returns the ``outcome``, ``turns_made``, total usage for those turns and the final ``reply``.
    """
    is_answer = F.col("stop_reason") == "end_turn"
    distinct_turns = turns.select(
        "claim_id",
        "turn",
        *USAGE_COLUMNS,
        is_answer.alias("answers"),
        F.when(is_answer, F.col("reply")).alias("reply"),
    ).distinct()
    cumulative_window = (
        Window.partitionBy("claim_id")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_over_budget = (F.col("position") >= budget.turns) | (
        F.col("input_tokens") + F.col("output_tokens") > budget.tokens
    )
    outcome = first_matching_key(
        {
            "answered": F.col("answers"),
            "tripped": is_over_budget,
            "unfinished": F.lit(True),
        }
    )
    state = F.struct(
        F.col("position").alias("turns_made"), "outcome", *USAGE_COLUMNS, "reply"
    )
    first_terminal_state = F.min(F.when(F.col("outcome") != "unfinished", state))
    return (
        top_k_per_group(distinct_turns, ["claim_id"], [F.asc("turn")], budget.turns)
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in USAGE_COLUMNS}
        )
        .withColumn("outcome", outcome)
        .groupBy("claim_id")
        .agg(F.coalesce(first_terminal_state, F.max(state)).alias("end"))
        .select("claim_id", "end.*")
    )


def compute_token_usage(conversations: DataFrame) -> DataFrame:
    """Return actual and recorded tokens per claim. A circuit breaker trip records zero tokens."""
    total_tokens = F.col("input_tokens") + F.col("output_tokens")
    return conversations.select(
        "claim_id",
        "outcome",
        "turns_made",
        total_tokens.alias("spent_tokens"),
        F.when(F.col("outcome") == "tripped", 0)
        .otherwise(total_tokens)
        .alias("recorded_tokens"),
    )


def parse_replies(df: DataFrame) -> DataFrame:
    """Parse ``reply`` into ``decision``, ``confidence`` and ``reason``, or set ``error``.

    Handles JSON wrapped in a code fence or preceded by prose, since models produce both. The
    ``reply`` column is dropped.
    """
    reply = F.col("reply")
    embedded_json = F.when(
        ~reply.startswith("{"), F.regexp_substr(reply, F.lit(r"\{[^{}]*\}"))
    )
    cleaned = df.withColumn("reply", strip_code_fence(reply)).withColumn(
        "reply", F.coalesce(embedded_json, reply)
    )
    fields = {
        "decision": json.string_at("doc", "decision"),
        "confidence": json.numeric_text_at("doc", "confidence").try_cast("double"),
        "reason": json.string_at("doc", "reason"),
    }
    is_valid = is_true(
        F.col("decision").isin(*DECISIONS)
        & F.col("confidence").between(0, 1)
        & F.col("reason").isNotNull()
    )
    error = first_matching_key(
        {"bad_json": F.col("doc").isNull(), "invalid": ~is_valid}
    )
    return (
        json.with_json_value(cleaned, "reply")
        .withColumns(fields)
        .withColumns(
            {**{name: F.when(is_valid, F.col(name)) for name in fields}, "error": error}
        )
        .drop("reply", "doc")
    )


def apply_confidence_threshold(
    decisions: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Route decisions below ``min_confidence`` to review, noting the original in ``reason``."""
    needs_review = (F.col("confidence") < min_confidence) & (
        F.col("decision") != "review"
    )
    override_reason = F.format_string(LOW_CONFIDENCE_REASON, "decision", "reason")
    return decisions.withColumns(
        {
            "decision": F.when(needs_review, "review").otherwise(F.col("decision")),
            "reason": F.when(needs_review, override_reason).otherwise(F.col("reason")),
        }
    )


def build_triage_outcomes(
    claims: DataFrame, turns: DataFrame, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return one row per claim with its usage, cost, and post-guardrail decision or error."""
    conversations = claims.select("claim_id").join(
        replay_turns(turns, budget), "claim_id", "left"
    )
    decisions = apply_confidence_threshold(parse_replies(conversations)).fillna(
        0, list(USAGE_COLUMNS)
    )
    is_tripped = F.col("outcome") == "tripped"
    fallback_values = {
        "decision": "review",
        "confidence": 0.0,
        "reason": CIRCUIT_BREAKER_REASON,
        "error": None,
    }
    fallback_values |= dict.fromkeys(USAGE_COLUMNS, 0)
    return (
        decisions.withColumn(
            "error",
            F.when(F.col("outcome") == "answered", F.col("error")).otherwise(
                "no_answer"
            ),
        )
        .select(
            "claim_id",
            *[
                F.when(is_tripped, value).otherwise(F.col(name)).alias(name)
                for name, value in fallback_values.items()
            ],
        )
        .withColumn("confidence", F.col("confidence").cast("decimal(4,3)"))
        .withColumn("cost_usd", cost_usd(F.col("input_tokens"), F.col("output_tokens")))
    )
