"""Reports and audits over the decision log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from opsflow.functions import json
from opsflow.functions.logic import matching_condition_names
from opsflow.functions.times import utc_date, week_start
from opsflow.operators.joins import salted_join
from opsflow.operators.percentiles import exact_percentiles
from opsflow.operators.ranking import greatest_per_key
from opsflow.plans.triage.answers import MIN_CONFIDENCE, DECISIONS
from opsflow.plans.triage.usage import is_breaker_trip, total_cost_usd
from opsflow.sources.scratch import materialize
from opsflow.sources.tables import get_channel_messages

SUBMITTED_CHANNEL = "claims.submitted"

# Thresholds above which triage is considered unhealthy.
SLOW_MS = 5000
MAX_REJECT_SHARE = 0.30
MAX_REVIEW_SHARE = 0.25
MAX_DAILY_COST_USD = 50


def _sort_newest_first(decisions: DataFrame) -> DataFrame:
    return decisions.orderBy(F.desc_nulls_last("created_at"), "triage_id")


def _with_run_date(decisions: DataFrame) -> DataFrame:
    timestamped = decisions.where(F.col("created_at").isNotNull())
    return timestamped.withColumn("run_date", utc_date("created_at"))


def _slow_and_breaker_trip_counts() -> list[Column]:
    return [
        F.count_if(F.col("latency_ms") > SLOW_MS).alias("slow_count"),
        F.count_if(is_breaker_trip()).alias("breaker_trips"),
    ]


def join_decisions_with_claims(decisions: DataFrame, claims: DataFrame) -> DataFrame:
    """Inner-join decisions with claims to add the claim type and amount, sorted newest first."""
    detail_cols = (
        "claim_type",
        "amount_eur",
        "decision",
        "confidence",
        "reason",
        "created_at",
    )
    joined = salted_join(decisions, claims, ["claim_id"], spread_by="triage_id")
    return _sort_newest_first(joined.select("triage_id", "claim_id", *detail_cols))


def get_low_confidence_decisions(
    decisions: DataFrame, threshold: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return decisions with confidence below ``threshold``, newest first.

    ``gate_missed`` flags those that were not sent to review.
    """
    low_confidence = decisions.where(F.col("confidence") < threshold).select(
        "triage_id", "claim_id", "decision", "confidence", "reason", "created_at"
    )
    return _sort_newest_first(
        low_confidence.withColumn("gate_missed", F.col("decision") != "review")
    )


def backtest_models(decisions: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute each model's decision distribution and its agreement with claim handlers.

    Only a model's latest decision for each claim is evaluated.
    """
    order_by = ["created_at", "triage_id"]
    predictions = decisions.dropna(subset="claim_id").select(
        "model", "claim_id", *order_by, "decision"
    )
    labeled_claims = claims.where(F.col("status").isin("approved", "rejected"))
    decision = F.col("decision")
    status = F.col("status")
    is_wrong_approval = (decision == "approve") & (status == "rejected")
    is_wrong_rejection = (decision == "reject") & (status == "approved")
    evaluated_count = F.count_if(
        decision.isin("approve", "reject") & status.isNotNull()
    )

    def sum_amount_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("amount_eur")).otherwise(0)).cast(
            "decimal(28,2)"
        )

    return (
        greatest_per_key(predictions, ["model", "claim_id"], order_by)
        .join(labeled_claims, "claim_id", "left")
        .groupBy("model")
        .agg(
            F.count("*").alias("claims"),
            *[
                F.avg((decision == value).cast("int")).alias(f"{value}_share")
                for value in ("approve", "review", "reject")
            ],
            evaluated_count.alias("judged"),
            F.count_if(is_wrong_approval).alias("wrong_approvals"),
            F.count_if(is_wrong_rejection).alias("wrong_rejections"),
            sum_amount_if(is_wrong_approval).alias("wrongly_approved_eur"),
            sum_amount_if(is_wrong_rejection).alias("wrongly_rejected_eur"),
            F.try_divide(
                evaluated_count - F.count_if(is_wrong_approval | is_wrong_rejection),
                evaluated_count,
            ).alias("agreement"),
        )
    )


def summarize_weekly_decisions(decisions: DataFrame, first_weekday: int) -> DataFrame:
    """Aggregate count, share and mean confidence by week and decision.

    Each row also includes the total cost for its week and for the previous week.
    """
    weekly_stats = (
        _with_run_date(decisions)
        .groupBy(
            week_start(F.col("run_date"), first_weekday).alias("week_start"), "decision"
        )
        .agg(
            F.count("*").alias("decision_count"),
            (F.sum("confidence").cast("double") / F.count("*")).alias(
                "mean_confidence"
            ),
            *_slow_and_breaker_trip_counts(),
            total_cost_usd().alias("cost"),
        )
    )
    # Duplicate each row into the next week, where it only contributes to the previous-week cost.
    exploded = weekly_stats.withColumn("days_later", F.explode(F.lit([0, 7])))
    is_current_week = F.col("days_later") == 0
    week_window = Window.partitionBy(F.date_add("week_start", "days_later"))

    def sum_over_week(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column))).over(week_window)

    cost_filters = {
        "week_cost_usd": is_current_week,
        "previous_week_cost_usd": ~is_current_week,
    }
    return (
        exploded.select(
            "days_later",
            "week_start",
            "decision",
            "decision_count",
            F.try_divide(
                100 * F.col("decision_count"),
                sum_over_week(is_current_week, "decision_count"),
            ).alias("pct"),
            "mean_confidence",
            "slow_count",
            "breaker_trips",
            *[
                sum_over_week(condition, "cost").cast("decimal(24,6)").alias(name)
                for name, condition in cost_filters.items()
            ],
        )
        .where(is_current_week)
        .drop("days_later")
    )


def format_latest_week(weekly_summary: DataFrame) -> str:
    """Format the latest week of :func:`summarize_weekly_decisions` as text for the operations team.

    Decision values other than the three known ones are grouped under ``other``.
    """
    is_latest_week = (
        F.col("week_start") == weekly_summary.agg(F.max("week_start")).scalar()
    )
    total_count = F.sum("decision_count")
    decision_category = F.when(
        F.col("decision").isin(*DECISIONS), F.col("decision")
    ).otherwise("other")
    rows = (
        weekly_summary.where(is_latest_week)
        .withColumn("decision", decision_category)
        .groupBy("week_start", "week_cost_usd", "previous_week_cost_usd", "decision")
        .agg(
            *[
                F.sum(c).alias(c)
                for c in ("decision_count", "pct", "slow_count", "breaker_trips")
            ],
            (
                F.sum(F.col("mean_confidence") * F.col("decision_count")) / total_count
            ).alias("confidence"),
        )
        .collect()
    )
    if not rows:
        return "No triage decisions have been recorded.\n"
    rows.sort(key=lambda row: (*DECISIONS, "other").index(row.decision))
    week = rows[0]
    previous_cost = rows[0].previous_week_cost_usd
    previous_cost_text = (
        "no figure" if previous_cost is None else f"${previous_cost:.2f}"
    )
    lines = [
        f"Claims triage, week of {week.week_start}",
        *(
            f"  {row.decision}: {row.decision_count} ({row.pct:.1f}%), "
            f"mean confidence {row.confidence:.2f}"
            for row in rows
        ),
        f"Model cost: ${week.week_cost_usd:.2f} (week before: {previous_cost_text})",
        f"Needs attention: {', '.join(_get_weekly_warnings(rows)) or 'nothing'}",
    ]
    return "\n".join(lines) + "\n"


def _get_weekly_warnings(rows: Sequence[Row]) -> list[str]:
    thresholds = {"reject": MAX_REJECT_SHARE, "review": MAX_REVIEW_SHARE}
    counts = {
        "slow claims": sum(row.slow_count for row in rows),
        "breaker trips": sum(row.breaker_trips for row in rows),
    }
    return [
        *(
            f"high {r.decision} rate"
            for r in rows
            if r.pct / 100 > thresholds.get(r.decision, 1)
        ),
        *(f"{count} {label}" for label, count in counts.items() if count),
    ]


def summarize_daily_health(decisions: DataFrame) -> DataFrame:
    """Compute the daily decision distribution, latency and cost, and flag threshold breaches."""
    # Materialize a small histogram by day and latency so that all metrics come from a single scan.
    histogram = materialize(
        _with_run_date(decisions)
        .groupBy("run_date", "latency_ms")
        .agg(
            F.count("*").alias("count"),
            *[
                F.count_if(F.col("decision") == name).alias(name)
                for name in ("reject", "review")
            ],
            *_slow_and_breaker_trip_counts(),
            *[F.sum(name).alias(name) for name in ("input_tokens", "output_tokens")],
        )
    )
    daily_stats = histogram.groupBy("run_date").agg(
        F.sum("count").alias("decision_count"),
        (F.sum("reject") / F.sum("count")).alias("reject_share"),
        (F.sum("review") / F.sum("count")).alias("review_share"),
        F.sum("slow_count").alias("slow_count"),
        F.sum("breaker_trips").alias("breaker_trips"),
        total_cost_usd().alias("cost_usd"),
    )
    percentiles = {"p95_latency_ms": 0.95}
    p95 = exact_percentiles(histogram, ["run_date"], "latency_ms", "count", percentiles)
    anomaly_conditions = {
        "reject_rate": F.col("reject_share") > MAX_REJECT_SHARE,
        "review_rate": F.col("review_share") > MAX_REVIEW_SHARE,
        "latency": F.col("p95_latency_ms") > SLOW_MS,
        "breaker": F.col("breaker_trips") > 0,
        "cost": F.col("cost_usd") > MAX_DAILY_COST_USD,
    }
    return daily_stats.join(p95, "run_date", "left").select(
        *daily_stats.drop("cost_usd").columns,
        "p95_latency_ms",
        "cost_usd",
        matching_condition_names(anomaly_conditions).alias("anomalies"),
    )


def summarize_daily_cost(decisions: DataFrame) -> DataFrame:
    """Aggregate decision counts, token usage and cost by day and model."""
    return (
        _with_run_date(decisions)
        .groupBy("run_date", "model")
        .agg(
            F.count("*").alias("decisions"),
            F.sum("input_tokens").alias("input_tokens"),
            F.sum("output_tokens").alias("output_tokens"),
            total_cost_usd().alias("cost_usd"),
        )
    )


def find_undecided_submissions(messages: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return claims that have a submission event but no matching decision."""
    events = json.parse_json_objects(
        get_channel_messages(messages, SUBMITTED_CHANNEL), "body", "claim_id"
    )
    submitted = (
        events.groupBy(json.integer_at("doc", "claim_id").alias("claim_id"))
        .agg(
            F.count("*").alias("submissions"),
            F.min("received_at").alias("first_received_at"),
        )
        .where(F.col("claim_id").isNotNull())
    )
    return submitted.join(
        decisions.select("claim_id").distinct(), "claim_id", "left_anti"
    )
