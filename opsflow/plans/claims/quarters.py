"""Quarterly partitioning for the claims table."""

from dataclasses import dataclass
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.clock import to_utc
from opsflow.functions.times import utc_date, in_time_range
from opsflow.operators.joins import union_all
from opsflow.sources.scratch import materialize

DEFAULT_PERIOD = "default"


class ReconciliationError(RuntimeError):
    """Raised when source and target row counts differ."""


@dataclass(frozen=True)
class QuarterPartitioner:
    """Partitions claims by UTC quarter in ``[start, end)``; the rest go to a default partition."""

    start: date = date(2024, 1, 1)
    end: date = date(2026, 7, 1)

    def __post_init__(self):
        if any(
            boundary.day != 1 or boundary.month % 3 != 1
            for boundary in (self.start, self.end)
        ):
            raise ValueError("start and end must be first days of quarters")

    def period(self) -> Column:
        """Return a claim's partition value, such as ``2025_q3``."""
        claim_date = utc_date("created_at")
        quarter_label = F.concat_ws(
            "_q",
            F.year(claim_date).cast("string"),
            F.quarter(claim_date).cast("string"),
        )
        return F.when(
            in_time_range("created_at", self.start, self.end), quarter_label
        ).otherwise(DEFAULT_PERIOD)

    def overlapping(self, start: date | datetime, end: date | datetime) -> list[str]:
        """Return the partitions that overlap ``[start, end)``."""
        start, end = to_utc(start), to_utc(end)
        start_month, end_month = (
            12 * boundary.year + boundary.month - 1
            for boundary in (self.start, self.end)
        )
        boundaries = [
            to_utc(date(m // 12, m % 12 + 1, 1))
            for m in range(start_month, end_month + 1, 3)
        ]
        periods = [
            f"{quarter_start.year}_q{quarter_start.month // 3 + 1}"
            for quarter_start, quarter_end in pairwise(boundaries)
            if quarter_start < end and start < quarter_end
        ]
        needs_default_partition = start < to_utc(self.start) or end > to_utc(self.end)
        return [*periods, DEFAULT_PERIOD] if needs_default_partition else periods

    def arrange(self, claims: DataFrame) -> DataFrame:
        """Add ``period`` and sort within partitions to enable data skipping on status and time."""
        with_period = claims.withColumn("period", self.period())
        return with_period.sortWithinPartitions("period", "status", "created_at")

    def scan(
        self,
        table: DataFrame,
        start: date | datetime,
        end: date | datetime,
        status: str,
    ) -> DataFrame:
        """Return claims with ``status`` in ``[start, end)``, pruning non-overlapping partitions."""
        return table.where(
            F.col("period").isin(self.overlapping(start, end))
            & in_time_range("created_at", start, end)
            & (F.col("status") == status)
        ).select("id", "member_id", "amount", "status", "created_at")


def reconcile_row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source and target row counts per ``period`` and overall, raising on any mismatch."""
    combined = union_all(
        [
            source.select("period", F.lit(True).alias("in_source")),
            target.select("period", F.lit(False).alias("in_source"), "amount"),
        ]
    )
    aggregations = {
        "source_rows": F.count_if("in_source"),
        "table_rows": F.count_if(~F.col("in_source")),
        "total_amount": F.sum("amount"),
    }
    period_totals = combined.groupBy("period").agg(
        *[value.alias(name) for name, value in aggregations.items()]
    )
    grand_total = period_totals.agg(
        F.lit("all").alias("period"),
        *[F.sum(name).alias(name) for name in aggregations],
    )
    report = materialize(
        period_totals.unionByName(grand_total)
        .fillna(0, ["source_rows", "table_rows"])
        .withColumn("total_amount", F.col("total_amount").cast("decimal(28,2)"))
        .withColumn("reconciled", F.col("source_rows") == F.col("table_rows"))
    )
    if mismatches := report.where(~F.col("reconciled")).collect():
        raise ReconciliationError(
            f"row counts differ between source and copy: {mismatches}"
        )
    return report
