"""Data quality checks that return failing rows or failure counts per check."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import any_of, matching_condition_names
from opsflow.operators.joins import salted_join


def find_failing_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the rows that fail any check, with the names of those checks in ``failed_checks``.

    ``checks`` maps each check name to its failure condition.
    """
    return df.where(any_of(checks.values())).withColumn(
        "failed_checks", matching_condition_names(checks)
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column``, with their count in ``occurrences``."""
    counts = df.groupBy(column).agg(F.count("*").alias("occurrences"))
    return counts.where(F.col(column).isNotNull() & (F.col("occurrences") > 1))


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, child_id: str
) -> DataFrame:
    """Return the child rows whose non-null foreign ``key`` has no matching parent."""
    keyed_df = child_df.where(F.col(key).isNotNull())
    return salted_join(
        keyed_df, parent_df.select(key), [key], spread_by=child_id, how="left_anti"
    )


def check_table(
    df: DataFrame, key: str, unique_check_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Run all checks in one scan and return ``check_name``, ``rows_checked`` and ``failures``.

    The check named ``unique_check_name`` counts the duplicated non-null values of ``key``. Each
    entry in ``checks`` counts the rows that match its failure condition.
    """
    per_key = df.groupBy(key).agg(
        F.count("*").alias("rows"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    )
    totals = per_key.agg(
        F.sum("rows").alias("rows_checked"),
        F.count_if(F.col(key).isNotNull() & (F.col("rows") > 1)).alias(
            unique_check_name
        ),
        *[F.sum(name).alias(name) for name in checks],
    )
    return (
        totals.fillna(0)
        .unpivot("rows_checked", [unique_check_name, *checks], "check_name", "failures")
        .select("check_name", "rows_checked", "failures")
    )
