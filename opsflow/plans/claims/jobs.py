"""Entry points for claims jobs. Any output is written under ``output_dir``."""

import logging
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from opsflow.clock import DEFAULT_AS_OF
from opsflow.operators.checks import find_duplicate_values
from opsflow.plans.claims import intake, models, quality, search, serving
from opsflow.plans.claims.quarters import QuarterPartitioner, reconcile_row_counts
from opsflow.plans.claims.warehouse import (
    STAGED_VIEW,
    ClaimsWarehouse,
    CleanClaimsTable,
    DataQualityError,
    compute_daily_totals,
)
from opsflow.sources.jdbc import read_claims_of_day
from opsflow.sources.scratch import materialize, resolve_output_dir
from opsflow.sources.tables import read_table, replace_table

LAST_FULL_DAY = DEFAULT_AS_OF.date() - timedelta(days=1)

logger = logging.getLogger(__name__)


def _read_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_claims")


def _read_staged_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stage_claims(_read_raw_claims(spark, data_dir))


def _build_member_signals(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    recent_claims = models.filter_to_signal_window(
        _read_staged_claims(spark, data_dir), as_of
    )
    return models.compute_member_signals(
        models.deduplicate_claims(recent_claims), as_of
    )


def _write_quarterly_table(claims: DataFrame, output_dir: str | None) -> DataFrame:
    return replace_table(
        QuarterPartitioner().arrange(claims),
        output_dir,
        "claims_by_quarter",
        ["period"],
    )


def claims_daily_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = LAST_FULL_DAY,
    jdbc_url: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the nightly ETL: extract and load one day, then rebuild, validate and publish the models.

    A new warehouse is first backfilled with all claims before ``day``. If ``jdbc_url`` is set,
    ``day`` is read from the application database. Returns one row per data quality check; if
    ``strict``, a failure raises ``DataQualityError``.
    """
    source = _read_raw_claims(spark, data_dir)
    warehouse = ClaimsWarehouse(spark, resolve_output_dir(spark, output_dir))
    warehouse.load_history(source, before=day)
    if jdbc_url:
        source = read_claims_of_day(spark, jdbc_url, day)
    check_results = warehouse.run_day(source, day)
    if strict and (status := warehouse.status(day)) != "published":
        raise DataQualityError(status)
    return check_results


def claims_extract_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_day: date = LAST_FULL_DAY,
) -> DataFrame:
    """Extract all claims into daily staging partitions and return their totals.

    ``refresh_day`` is re-extracted at the end to pick up late-arriving rows.
    """
    warehouse = ClaimsWarehouse(spark, resolve_output_dir(spark, output_dir))
    warehouse.extract(_read_raw_claims(spark, data_dir))
    warehouse.extract(_read_raw_claims(spark, data_dir), refresh_day)
    return compute_daily_totals(warehouse.read_extracts())


def load_staged_claims(spark: SparkSession, output_dir: str) -> DataFrame:
    """Append the staged days missing from the raw table and return its daily totals."""
    warehouse = ClaimsWarehouse(spark, output_dir)
    warehouse.load()
    return compute_daily_totals(warehouse.raw.read()).drop("distinct_ids")


def merge_claims_load(
    spark: SparkSession, data_dir: str, output_dir: str, load_id: str
) -> DataFrame:
    """Merge a batch of raw claims into the clean claims table and return the updated table."""
    table = CleanClaimsTable(spark, f"{output_dir}/claims_current")
    table.merge(_read_raw_claims(spark, data_dir), load_id)
    return table.read()


def claims_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned, deduplicated claims table used for analytics."""
    staged = _read_staged_claims(spark, data_dir)
    staged.createOrReplaceTempView(STAGED_VIEW)
    return replace_table(models.clean_claims(staged), output_dir, "claims_clean")


def fraud_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the table that flags members by recent claim count, total amount or pending count."""
    signals = replace_table(
        _build_member_signals(spark, data_dir, as_of), output_dir, "fraud_signals"
    )
    sample_member_ids = [
        row.member_id for row in models.get_first_flagged_members(signals).collect()
    ]
    logger.info("flagged members include %s", sample_member_ids)
    return signals


def flagged_members(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """Return fraud signals for the first ``k`` flagged members as a read-only spot check."""
    return models.get_first_flagged_members(
        _build_member_signals(spark, data_dir, as_of), k
    )


def fraud_flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's fraud flag on each of their claim dates, over the full history."""
    clean = models.deduplicate_claims(
        _read_staged_claims(spark, data_dir).drop("description")
    )
    return models.compute_signal_history(clean)


def claims_freshness(spark: SparkSession, data_dir: str, dates: int = 7) -> DataFrame:
    """Report data freshness with clean claim totals for the latest dates and overall."""
    staged = _read_staged_claims(spark, data_dir).drop(
        "member_id", "status", "description"
    )
    return models.summarize_freshness(models.deduplicate_claims(staged), dates)


def claims_check_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw claims that fail row-level checks, recording which checks failed."""
    invalid_claims = quality.find_invalid_claims(_read_raw_claims(spark, data_dir))
    return replace_table(invalid_claims, output_dir, "claims_quarantine")


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claim ids in the staged claims, before deduplication."""
    return find_duplicate_values(_read_staged_claims(spark, data_dir), "claim_id")


def duplicate_claim_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims with identical content but different ids."""
    return quality.find_content_duplicates(_read_raw_claims(spark, data_dir))


def claims_quarter_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy claims into quarterly partitions, failing if source and target row counts differ."""
    source = _read_raw_claims(spark, data_dir)
    target = _write_quarterly_table(source, output_dir)
    return reconcile_row_counts(
        source.withColumn("period", QuarterPartitioner().period()), target
    )


def claims_period_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = datetime(2026, 1, 1, tzinfo=UTC),
    end: datetime = datetime(2026, 4, 1, tzinfo=UTC),
    status: str = "pending",
    table_dir: str | None = None,
) -> DataFrame:
    """Read claims for a time range and status, using partition pruning.

    ``table_dir`` is the path to an existing quarterly table; if omitted, the table is built first.
    """
    if table_dir:
        table = spark.read.parquet(table_dir)
    else:
        table = _write_quarterly_table(_read_raw_claims(spark, data_dir), output_dir)
    return QuarterPartitioner().scan(table, start, end, status)


def claim_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store valid claim forms as pending claims and quarantine the rest with a reject reason."""
    forms = materialize(
        intake.validate_forms(read_table(spark, data_dir, "inbound_messages"))
    )
    intake.store_forms(forms, resolve_output_dir(spark, output_dir))
    return forms.drop("received_at", "body")


def latest_claims(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the latest ``k`` claims."""
    return serving.get_latest_claims(_read_raw_claims(spark, data_dir), k)


def recent_pending_claims(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Return the claim handlers' backlog of recent pending claims, newest first."""
    return serving.backlog(_read_raw_claims(spark, data_dir), as_of, days)


def claim_status_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Aggregate recent claim counts and amounts by status."""
    return serving.summarize_by_status(_read_raw_claims(spark, data_dir), as_of, days)


def member_claim_history(
    spark: SparkSession, data_dir: str, all_length: int = 100, pending_length: int = 20
) -> DataFrame:
    """Build two portal lists for each member: latest claims and latest pending claims."""
    return serving.build_member_claim_lists(
        _read_raw_claims(spark, data_dir), all_length, pending_length
    )


def member_cache_warmup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
    members: int = 1000,
    history_length: int = 100,
) -> DataFrame:
    """Rebuild the serving table of JSON claim histories for the most active members."""
    claims = _read_raw_claims(spark, data_dir)
    active_members = serving.get_most_active_members(claims, as_of, days, members)
    histories = serving.build_json_histories(claims, active_members, history_length)
    return replace_table(histories, output_dir, "member_histories")


def claim_text_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query: str = "physiotherapy specialist",
    table_dir: str | None = None,
) -> DataFrame:
    """Find claims whose description contains every query term, in any inflection.

    ``table_dir`` is the path to an existing search index; if omitted, the index is built first.
    """
    if table_dir:
        indexed_claims = spark.read.parquet(table_dir)
    else:
        claims = _read_raw_claims(spark, data_dir).select(
            "id", "member_id", "description", "amount"
        )
        indexed_claims = replace_table(
            search.with_search_terms(claims), output_dir, "claim_search_terms"
        )
    return search.search(indexed_claims, query)
