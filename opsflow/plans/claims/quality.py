"""Data quality checks for claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.operators.checks import check_table, find_failing_rows
from opsflow.operators.joins import union_all

# Valid claim statuses.
ACCEPTED_STATUSES = ("pending", "approved", "rejected", "under_review")


def _is_unknown_status(status: Column) -> Column:
    return ~status.isin(*ACCEPTED_STATUSES)


def find_invalid_claims(raw: DataFrame) -> DataFrame:
    """Return raw rows that fail a row-level check, with the check names in ``failed_checks``."""
    return find_failing_rows(
        raw,
        {
            "id_not_null": F.col("id").isNull(),
            "member_not_null": F.col("member_id").isNull(),
            "amount_not_null": F.col("amount").isNull(),
            "amount_positive": F.col("amount") <= 0,
            "status_accepted": _is_unknown_status(F.lower("status")),
        },
    )


def check_models(staged: DataFrame, clean: DataFrame, signals: DataFrame) -> DataFrame:
    """Run the eight checks required to publish the models, returning one row per check."""
    is_member_id_null = F.col("member_id").isNull()
    clean_failure_conditions = {
        "clean_id_not_null": F.col("claim_id").isNull(),
        "clean_member_not_null": is_member_id_null,
        "clean_amount_not_null": F.col("claim_amount").isNull(),
        "clean_status_accepted": _is_unknown_status(F.col("status")),
    }
    signal_failure_conditions = {"signals_member_not_null": is_member_id_null}
    results = [
        check_table(staged, "claim_id", "staged_id_unique", {}),
        check_table(clean, "claim_id", "clean_id_unique", clean_failure_conditions),
        check_table(
            signals, "member_id", "signals_member_unique", signal_failure_conditions
        ),
    ]
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def find_content_duplicates(raw: DataFrame) -> DataFrame:
    """Find claims that differ only by id, which an id uniqueness check cannot detect."""
    return (
        raw.where(F.col("id").isNotNull())
        .groupBy("member_id", "amount", "description", "status", "created_at")
        .agg(
            F.count_distinct("id").alias("id_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("id_count") > 1)
    )
