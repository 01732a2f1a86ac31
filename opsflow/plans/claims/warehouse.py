"""The claims warehouse: daily extracts, the raw table and the published models.

Layout under the warehouse root::

    claims/date=<day>/   one extract partition per day
    raw_claims/          the raw table; each commit note lists all days loaded so far
    models/              validated releases, each with claims_clean and fraud_signals
    runs/<day>/          step completion markers and status of a nightly run
"""

import logging
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import batched
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.times import instant, utc_date, in_time_range
from opsflow.plans.claims import models, quality
from opsflow.session import NO_COALESCE_SETTINGS, overridden
from opsflow.sources import files, schemas
from opsflow.sources.commits import AppendTable, CommitLog
from opsflow.sources.keyed import KeyedTable, partition_by_id_range
from opsflow.sources.scratch import materialize, materialized

STAGED_VIEW = "staged_claims"

logger = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """The models failed their data quality checks and were not published."""


class ClaimsWarehouse:
    """The steps of the nightly claims job. Each is safe to retry after an interruption."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = AppendTable(spark, f"{root}/raw_claims", schemas.RAW_CLAIMS)
        self._extracts = f"{root}/claims"
        self._releases = CommitLog(spark, f"{root}/models")

    def extract(self, source: DataFrame, day: date | None = None) -> None:
        """Stage the claims for ``day``, or for all days, partitioned by date.

        Re-extracting a day overwrites its partition. If ``source`` has no claims for a day, its
        partition is truncated when that day is passed as ``day``, and left unchanged otherwise.
        """
        claims = source.select(*self.raw.schema.names).where(
            F.col("created_at").isNotNull()
        )
        if day is not None:
            day_claims = claims.where(
                in_time_range("created_at", day, day + timedelta(days=1))
            )
            partition_dir = f"{self._extracts}/date={day}"
            if files.exists(self.spark, partition_dir) and day_claims.isEmpty():
                day_claims.limit(0).write.mode("overwrite").parquet(partition_dir)
                return
            extract_df = day_claims.withColumn("date", utc_date("created_at"))
        else:
            # Rebalance by date to avoid small files and to split skewed days across tasks.
            extract_df = claims.withColumn("date", utc_date("created_at")).hint(
                "rebalance", "date"
            )
        writer = extract_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        with overridden(self.spark, NO_COALESCE_SETTINGS):
            writer.parquet(self._extracts, partitionBy="date")

    def extracted_days(self) -> set[date]:
        """Return the days that have a staged extract."""
        names = files.child_names(self.spark, self._extracts)
        return {
            date.fromisoformat(n.removeprefix("date="))
            for n in names
            if n.startswith("date=")
        }

    def read_extracts(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the extracts for ``days`` (default: all), with the ``date`` partition column."""
        reader = self.spark.read.schema(f"{schemas.RAW_CLAIMS}, date date")
        paths = (
            [self._extracts]
            if days is None
            else [f"{self._extracts}/date={d}" for d in days]
        )
        return reader.option("basePath", self._extracts).parquet(*paths)

    def loaded_days(self) -> set[date]:
        """Return the days already loaded into the raw table."""
        return set(map(date.fromisoformat, self.raw.latest_note().split()))

    def load(
        self,
        days: Iterable[date] | None = None,
        again: bool = False,
        days_per_append: int = 366,
    ) -> list[date]:
        """Append staged extracts to the raw table and return the days appended.

        Days without an extract are skipped. Days already loaded are also skipped unless ``again``
        is set, which appends duplicates. An interruption loses at most one batch of
        ``days_per_append`` days.
        """
        pending_days = self.extracted_days()
        if days is not None:
            pending_days &= set(days)
        if not again:
            pending_days -= self.loaded_days()
        for batch in batched(sorted(pending_days), days_per_append):
            commit_name = f"{batch[0]}..{batch[-1]}-{uuid4().hex[:8]}"
            self.raw.append(self.read_extracts(batch), commit_name, self._days_with)
        return sorted(pending_days)

    def load_history(self, source: DataFrame, before: date) -> None:
        """Backfill the raw table with claims whose ``created_at`` is null or precedes ``before``.

        Does nothing if the table already has a commit.
        """
        if self.raw.log.latest():
            return
        created_at = F.col("created_at")
        history = source.where((created_at < instant(before)) | created_at.isNull())
        self.raw.append(history, "history", self._days_with)

    def _days_with(self, batch_df: DataFrame) -> str:
        """Build the commit note listing all loaded days, including those in ``batch_df``.

        Collects one row per day to the driver.
        """
        rows = (
            batch_df.select(utc_date("created_at").alias("day"))
            .dropna()
            .distinct()
            .collect()
        )
        return " ".join(
            map(str, sorted(self.loaded_days() | {row.day for row in rows}))
        )

    def run_day(self, source: DataFrame, day: date) -> DataFrame:
        """Extract and load one day, rebuild the models, and publish them if all checks pass.

        Returns one row per check. A retry resumes from the first incomplete step.
        """
        run_dir = f"{self.root}/runs/{day}"
        markers = files.child_names(self.spark, run_dir)
        if "extracted" not in markers:
            self.extract(source, day)
            files.write_text(self.spark, f"{run_dir}/extracted")
        self.load([day])

        staged = models.stage_claims(self.raw.read())
        staged.createOrReplaceTempView(STAGED_VIEW)
        # A build can be reused as long as the raw table has no new commits.
        release = f"{day}-after-{len(self.raw.log.commits())}-loads"
        path = (
            files.read_text(self.spark, f"{run_dir}/{release}")
            if release in markers
            else None
        )
        if not path:
            path = self._build_models(staged, as_of=day + timedelta(days=1))
            files.write_text(self.spark, f"{run_dir}/{release}", path)

        clean_df = self.spark.read.schema(models.CLEAN_CLAIMS_SCHEMA).parquet(
            f"{path}/claims_clean"
        )
        signals = self.spark.read.parquet(f"{path}/fraud_signals")
        checks = materialize(quality.check_models(staged, clean_df, signals))
        failed = sorted(row.check_name for row in checks.collect() if not row.passed)
        if failed:
            logger.error(
                "the claims run for %s failed these checks: %s", day, ", ".join(failed)
            )
        elif not self._releases.find(release):
            self._releases.commit(release, path)
        status = f"failed: {' '.join(failed)}" if failed else "published"
        files.write_text(self.spark, f"{run_dir}/status", status)
        return checks.withColumn("published", F.lit(not failed))

    def status(self, day: date) -> str:
        """Return the last completed run status for ``day``: ``published`` or ``failed: <checks>``."""
        return files.read_text(self.spark, f"{self.root}/runs/{day}/status")

    def published(self, model: str) -> DataFrame | None:
        """Read ``claims_clean`` or ``fraud_signals`` from the latest release.

        Returns None if nothing has been published yet.
        """
        release = self._releases.latest()
        return self.spark.read.parquet(f"{release.folder}/{model}") if release else None

    def _build_models(self, staged: DataFrame, as_of: date) -> str:
        path = self._releases.new_folder()
        models.clean_claims(staged).write.parquet(f"{path}/claims_clean")
        clean_df = self.spark.read.schema(models.CLEAN_CLAIMS_SCHEMA).parquet(
            f"{path}/claims_clean"
        )
        models.compute_member_signals(clean_df, as_of).write.parquet(
            f"{path}/fraud_signals"
        )
        return path


class CleanClaimsTable:
    """The clean claims table, updated incrementally with each load instead of being rebuilt."""

    def __init__(self, spark: SparkSession, path: str):
        partitioning = partition_by_id_range("claim_id")
        self._table = KeyedTable(
            spark, path, models.CLEAN_CLAIMS_SCHEMA, ["claim_id"], partitioning
        )

    def merge(self, raw_claims: DataFrame, load_id: str) -> None:
        """Upsert a raw load, replacing an existing claim only if the incoming version is higher."""
        with materialized(models.stage_claims(raw_claims)) as staged:
            updates = self._table.outranking(staged, models.DEDUP_ORDER_COLUMNS).drop(
                "stored"
            )
            self._table.upsert(models.clean_claims(updates), load_id)

    def read(self) -> DataFrame:
        """Return one row per claim, as of the last completed merge."""
        return self._table.read()


def compute_daily_totals(raw_claims: DataFrame) -> DataFrame:
    """Compute daily row count, distinct ID count and total amount for source reconciliation."""
    return raw_claims.groupBy(utc_date("created_at").alias("claim_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )
