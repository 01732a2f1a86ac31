"""Warehouse models: staged claims, clean claims and member fraud signals."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.clock import to_utc
from opsflow.functions.text import strip
from opsflow.functions.times import instant, utc_date
from opsflow.operators.ranking import greatest_per_key

CLEAN_CLAIMS_SCHEMA = """
    claim_id bigint, member_id string, claim_amount decimal(18,2), description string,
    status string, claim_date date, created_at_ts timestamp, amount_tier string
"""

# Keep the latest version of each claim; the remaining columns are deterministic tie-breakers.
DEDUP_ORDER_COLUMNS = (
    "created_at_ts",
    "claim_amount",
    "member_id",
    "status",
    "description",
)

HIGH_TIER_THRESHOLD = 5000
MEDIUM_TIER_THRESHOLD = 1000


@dataclass(frozen=True)
class FraudThresholds:
    """Thresholds that flag a member when any one is exceeded within the last ``days`` days."""

    days: int = 30
    claims: int = 10
    amount: int = 20000
    pending: int = 5

    def exceeded(self) -> Column:
        """Return whether a row from :func:`aggregate_member_totals` exceeds any threshold."""
        return (
            (F.col("total_claims_30d") > self.claims)
            | (F.col("total_amount_30d") > self.amount)
            | (F.col("pending_count") > self.pending)
        )


FRAUD_THRESHOLDS = FraudThresholds()


def stage_claims(raw: DataFrame) -> DataFrame:
    """Keep rows with an id and a positive amount, and normalise columns. Does not deduplicate."""
    return raw.where(F.col("id").isNotNull() & (F.col("amount") > 0)).select(
        F.col("id").alias("claim_id"),
        "member_id",
        F.col("amount").cast("decimal(18,2)").alias("claim_amount"),
        F.lower(strip("description")).alias("description"),
        F.lower("status").alias("status"),
        utc_date("created_at").alias("claim_date"),
        F.col("created_at").alias("created_at_ts"),
    )


def deduplicate_claims(staged: DataFrame) -> DataFrame:
    """Keep the latest row per claim. Trailing tie-breaker columns can safely be dropped first."""
    order_columns = [
        column for column in DEDUP_ORDER_COLUMNS if column in staged.columns
    ]
    return greatest_per_key(staged, ["claim_id"], order_columns)


def clean_claims(staged: DataFrame) -> DataFrame:
    """Return the latest version of each claim with its amount tier."""
    amount = F.col("claim_amount")
    tier = F.when(amount > HIGH_TIER_THRESHOLD, "high").when(
        amount > MEDIUM_TIER_THRESHOLD, "medium"
    )
    return deduplicate_claims(staged).withColumn("amount_tier", tier.otherwise("low"))


def get_signal_window_start(
    as_of: date | datetime, thresholds: FraudThresholds = FRAUD_THRESHOLDS
) -> date:
    """Return the inclusive start date of the fraud signal lookback window."""
    return to_utc(as_of).date() - timedelta(days=thresholds.days)


def filter_to_signal_window(
    claims: DataFrame,
    as_of: date | datetime,
    thresholds: FraudThresholds = FRAUD_THRESHOLDS,
) -> DataFrame:
    """Select the signal input columns for claims from ``thresholds.days`` before ``as_of`` onward.

    Safe to apply before deduplication: if any version of a claim is in the window, so is the
    latest. Filtering first means only a month of data is read and shuffled.
    """
    recent_claims = claims.where(
        F.col("created_at_ts") >= instant(get_signal_window_start(as_of, thresholds))
    )
    return recent_claims.select(
        "claim_id", "created_at_ts", "claim_amount", "member_id", "status"
    )


def aggregate_member_totals(
    claims: DataFrame, *group_columns: Column | str, weight: Column | int = 1
) -> DataFrame:
    """Aggregate claim count, amount and pending count per member. Weight -1 retracts a claim."""
    weight = F.lit(weight)
    return claims.groupBy("member_id", *group_columns).agg(
        F.sum(weight).alias("total_claims_30d"),
        F.sum(F.col("claim_amount") * weight)
        .cast("decimal(28,2)")
        .alias("total_amount_30d"),
        F.sum(F.when(F.col("status") == "pending", weight).otherwise(0)).alias(
            "pending_count"
        ),
    )


def add_fraud_flag(
    totals: DataFrame, thresholds: FraudThresholds = FRAUD_THRESHOLDS
) -> DataFrame:
    """Add the average amount and fraud flag to the output of :func:`aggregate_member_totals`."""
    avg_amount = F.try_divide(
        F.col("total_amount_30d").cast("double"), "total_claims_30d"
    )
    return totals.select(
        "member_id",
        "total_claims_30d",
        "total_amount_30d",
        avg_amount.alias("avg_amount_30d"),
        "pending_count",
        thresholds.exceeded().alias("is_flagged"),
    )


def compute_member_signals(
    clean: DataFrame,
    as_of: date | datetime,
    thresholds: FraudThresholds = FRAUD_THRESHOLDS,
) -> DataFrame:
    """Compute fraud signals per member with recent claims, including any dated after ``as_of``."""
    return add_fraud_flag(
        aggregate_member_totals(filter_to_signal_window(clean, as_of, thresholds)),
        thresholds,
    )


def get_first_flagged_members(signals: DataFrame, k: int = 10) -> DataFrame:
    """Return the first ``k`` flagged members, ordered by id, for spot checks."""
    return signals.where("is_flagged").orderBy(F.asc_nulls_last("member_id")).limit(k)


def compute_signal_history(
    clean: DataFrame, thresholds: FraudThresholds = FRAUD_THRESHOLDS
) -> DataFrame:
    """Compute each member's end-of-day fraud signals for each of their claim dates.

    Claims are pre-aggregated so the window processes one row per day, even for pooled accounts.
    """
    daily_totals = aggregate_member_totals(
        clean.where(F.col("claim_date").isNotNull()), F.col("claim_date").alias("as_of")
    )
    member_window = Window.partitionBy("member_id").orderBy("day")
    rolling_window = member_window.rangeBetween(-thresholds.days, 0)
    was_flagged = F.lag("is_flagged", default=False).over(member_window)
    return (
        daily_totals.withColumn("day", F.unix_date("as_of"))
        .withColumns(
            {
                "total_claims_30d": F.sum("total_claims_30d").over(rolling_window),
                "total_amount_30d": F.sum("total_amount_30d")
                .over(rolling_window)
                .cast("decimal(28,2)"),
                "pending_count": F.sum("pending_count").over(rolling_window),
            }
        )
        .withColumn("is_flagged", thresholds.exceeded())
        .withColumn("newly_flagged", F.col("is_flagged") & ~was_flagged)
        .drop("day")
    )


def summarize_freshness(clean: DataFrame, num_dates: int = 7) -> DataFrame:
    """Return the count and amount for each of the latest ``num_dates`` claim dates and overall."""
    daily_totals = clean.groupBy("claim_date").agg(
        F.count("*").alias("claim_count"), F.sum("claim_amount").alias("total_amount")
    )
    # Drop null dates after the limit so both branches of the union share one aggregation.
    latest_totals = (
        daily_totals.orderBy(F.desc_nulls_last("claim_date"))
        .limit(num_dates)
        .dropna(subset="claim_date")
    )
    grand_total = daily_totals.agg(
        F.lit("total").alias("scope"),
        F.coalesce(F.sum("claim_count"), F.lit(0)).alias("claim_count"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
    )
    return latest_totals.select(F.lit("day").alias("scope"), "*").unionByName(
        grand_total, True
    )
