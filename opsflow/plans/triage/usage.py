"""Model usage and cost metrics: per-claim gauges and dashboard aggregations."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsflow.functions.numbers import band
from opsflow.operators.period import ALL_TIME, Period
from opsflow.operators.ranking import greatest_per_key
from opsflow.operators.ticks import (
    STEP,
    explode_interval_bounds,
    explode_range,
    ceil_to_tick,
    ceil_tick_index,
    tick_to_timestamp,
)
from opsflow.sources.keyed import KeyedTable, partition_by_id_range
from opsflow.sources.scratch import materialized

USAGE_COLUMNS = ("input_tokens", "output_tokens", "latency_ms")

# US dollars per million tokens.
INPUT_PRICE = 3
OUTPUT_PRICE = 15

# Lower bounds of the dashboard colour bands; values below the first threshold are green.
COST_BANDS = {25: "yellow", 50: "red"}
LATENCY_BANDS = {3000: "yellow", 5000: "red"}


def micro_dollars(input_tokens: Column, output_tokens: Column) -> Column:
    """Compute the token cost in millionths of a dollar, treating null counts as 0."""
    zero = F.lit(0).cast("bigint")
    return (
        F.coalesce(input_tokens, zero) * INPUT_PRICE
        + F.coalesce(output_tokens, zero) * OUTPUT_PRICE
    )


def cost_usd(input_tokens: Column, output_tokens: Column) -> Column:
    """Compute the exact token cost in US dollars."""
    return _micros_to_usd(micro_dollars(input_tokens, output_tokens))


def _micros_to_usd(micros: Column) -> Column:
    return (micros.cast("decimal(20,0)") * Decimal("0.000001")).cast("decimal(24,6)")


def total_cost_usd() -> Column:
    """Return an aggregate expression for the total cost of a group of decisions."""
    return cost_usd(F.sum("input_tokens"), F.sum("output_tokens"))


def is_breaker_trip() -> Column:
    """Check whether a stored decision is the sentinel written by the budget circuit breaker."""
    return (F.col("decision") == "review") & (F.col("confidence") == 0)


def aggregate_per_tick(decisions: DataFrame) -> DataFrame:
    """Aggregate decisions, rejections, breaker trips and cost over the interval up to each tick."""
    timestamped = decisions.where(F.col("created_at").isNotNull())
    return timestamped.groupBy(ceil_to_tick("created_at", STEP).alias("tick")).agg(
        F.count("*").alias("decided"),
        F.count_if(F.col("decision") == "reject").alias("rejected"),
        F.count_if(is_breaker_trip()).alias("trips"),
        micro_dollars(F.sum("input_tokens"), F.sum("output_tokens")).alias(
            "micro_dollars"
        ),
    )


def build_cost_timeline(decisions: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Compute claim count and cost by decision, using each claim's latest decision as of each hour.

    Each decision emits a positive delta at its own hour and a negative delta at the hour it is
    superseded, so the work scales with the number of decisions rather than claims times hours.
    """
    hour = timedelta(hours=1)
    decision_costs = decisions.dropna(subset=["claim_id", "created_at"]).select(
        *("claim_id", "created_at", "triage_id", "decision"),
        ceil_tick_index("created_at", hour).alias("slot"),
        micro_dollars(F.col("input_tokens"), F.col("output_tokens")).alias("cost"),
    )
    history = Period(end=period.end).of(decision_costs, "created_at")
    next_slot = F.lead("slot").over(Window.partitionBy("claim_id").orderBy("slot"))
    deltas = (
        greatest_per_key(history, ["claim_id", "slot"], ["created_at", "triage_id"])
        .withColumn("replaced", next_slot)
        .select(
            "decision",
            "cost",
            explode_interval_bounds(F.col("slot"), F.col("replaced")),
        )
        .groupBy("decision", "at")
        .agg(
            F.sum("sign").alias("claims"),
            F.sum(F.col("sign") * F.col("cost")).alias("cost"),
        )
    )
    first_slot, last_slot = (
        decision_costs.agg(agg_fn("slot")).scalar() for agg_fn in (F.min, F.max)
    )
    grid = (
        decision_costs.select("decision")
        .distinct()
        .withColumns({"first": first_slot, "last": last_slot})
    )
    cumulative_window = Window.partitionBy("decision").orderBy("at")
    return period.of(
        grid.withColumn("at", explode_range(F.col("first"), F.col("last")))
        .join(deltas, ["decision", "at"], "left")
        .fillna(0, ["claims", "cost"])
        .select(
            tick_to_timestamp(F.col("at"), hour).alias("tick"),
            "decision",
            F.sum("claims").over(cumulative_window).alias("claims"),
            _micros_to_usd(F.sum("cost").over(cumulative_window)).alias("cost_usd"),
        )
    )


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision for each claim, filling null usage values with 0."""
    order_by = ["created_at", "triage_id"]
    claim_decisions = decisions.where(F.col("claim_id").isNotNull()).select(
        "claim_id", *order_by, "decision", "confidence", *USAGE_COLUMNS
    )
    return greatest_per_key(claim_decisions, ["claim_id"], order_by).fillna(
        0, list(USAGE_COLUMNS)
    )


def summarize_usage(decisions: DataFrame) -> DataFrame:
    """Aggregate usage by decision value, counting only the latest decision for each claim.

    The result includes a grand total row with a null ``decision``.
    """
    sum_cols = ("claims", *USAGE_COLUMNS, "breaker_trips")
    per_decision = (
        get_latest_decisions(decisions)
        .withColumns(
            {"claims": F.lit(1), "breaker_trips": is_breaker_trip().cast("int")}
        )
        .groupBy("decision")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
    grand_total = per_decision.agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    ).fillna(0)
    summary = per_decision.unionByName(grand_total, allowMissingColumns=True).select(
        "decision",
        "claims",
        "input_tokens",
        "output_tokens",
        cost_usd(F.col("input_tokens"), F.col("output_tokens")).alias("cost_usd"),
        "breaker_trips",
        F.try_divide("latency_ms", "claims").alias("mean_latency_ms"),
    )
    return summary.withColumns(
        {
            "cost_band": band(F.col("cost_usd"), "green", COST_BANDS),
            "latency_band": band(F.col("mean_latency_ms"), "green", LATENCY_BANDS),
        }
    )


class GaugeTable:
    """A table of four gauges per claim that reflect its latest decision, in any push order."""

    SCHEMA = """
        claim_id bigint, metric string, value double, decision string, pushed_at timestamp,
        triage_id bigint
    """

    def __init__(self, spark: SparkSession, path: str):
        key = ["claim_id", "metric"]
        self._table = KeyedTable(
            spark, path, self.SCHEMA, key, partition_by_id_range("claim_id")
        )

    def push(self, decisions: DataFrame, push_id: str) -> None:
        """Upsert the gauges for a batch of decisions. Idempotent per ``push_id``."""
        metrics = {
            "llm_input_tokens_total": F.col("input_tokens"),
            "llm_output_tokens_total": F.col("output_tokens"),
            "llm_latency_ms": F.col("latency_ms"),
            "llm_cost_usd": cost_usd(F.col("input_tokens"), F.col("output_tokens")),
        }
        gauges = get_latest_decisions(decisions).unpivot(
            [
                "claim_id",
                "decision",
                F.col("created_at").alias("pushed_at"),
                "triage_id",
            ],
            [value.cast("double").alias(metric) for metric, value in metrics.items()],
            "metric",
            "value",
        )
        with materialized(gauges) as updates:
            self._table.upsert(
                self._table.outranking(updates, ["pushed_at", "triage_id"]), push_id
            )

    def read(self) -> DataFrame:
        """Return the current gauges, one row per claim and metric."""
        return self._table.read().drop("triage_id")
