"""Entry points for database workload reports."""

from pyspark.sql import DataFrame, SparkSession

from opsflow.plans.database import connections, statements, storage
from opsflow.sources.tables import read_table


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_snapshots")


def statement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timing statistics per normalized statement from the execution log."""
    return statements.compute_execution_stats(read_table(spark, data_dir, "pod_logs"))


def slowest_statements(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank each server's statements by mean execution time, with their share of its total time."""
    return statements.rank_by_mean_time(_read_snapshots(spark, data_dir), k)


def costliest_statements(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank each server's statements by total execution time."""
    return statements.rank_by_total_time(_read_snapshots(spark, data_dir), k)


def n_plus_one_statements(
    spark: SparkSession, data_dir: str, calls_above: int = 1000, k: int = 10
) -> DataFrame:
    """Find likely N+1 queries: frequent statements that average fewer than two rows per call."""
    return statements.find_n_plus_one_queries(
        _read_snapshots(spark, data_dir), calls_above, k
    )


def sessions_by_state(
    spark: SparkSession, data_dir: str, database: str = "claims"
) -> DataFrame:
    """Count a database's connections by state in each snapshot."""
    return connections.count_by_state(_read_snapshots(spark, data_dir), database)


def connection_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's open connections relative to its limit in each snapshot."""
    return connections.compute_saturation(_read_snapshots(spark, data_dir))


def idle_transactions(
    spark: SparkSession, data_dir: str, database: str = "claims"
) -> DataFrame:
    """List idle-in-transaction sessions, longest idle first."""
    return connections.find_idle_in_transaction(
        _read_snapshots(spark, data_dir), database
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each read replica's latest and maximum lag in bytes."""
    return connections.replica_lag(_read_snapshots(spark, data_dir))


def index_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each server's indexes from least to most used, to find candidates for removal."""
    return storage.rank_indexes_by_scans(_read_snapshots(spark, data_dir))


def table_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the disk usage of each table and its indexes."""
    return storage.get_table_sizes(_read_snapshots(spark, data_dir))
