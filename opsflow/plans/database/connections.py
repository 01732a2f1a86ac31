"""Sessions and replicas connected to each server."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.times import seconds_between
from opsflow.plans.database.snapshots import explode_latest_snapshot, rank_per_server


def _seconds_in_state() -> Column:
    return F.round(seconds_between("state_change", "captured_at")).cast("bigint")


def count_by_state(snapshots: DataFrame, database: str) -> DataFrame:
    """Count a database's connections per snapshot and state, with the longest time in that state."""
    snapshot_keys = ("snapshot_id", "instance", "captured_at")
    return (
        snapshots.select(*snapshot_keys, F.inline("sessions"))
        .where(F.col("datname") == database)
        .groupBy(*snapshot_keys, "state")
        .agg(
            F.count("*").alias("connections"),
            F.max(_seconds_in_state()).alias("max_age_seconds"),
        )
    )


def compute_saturation(snapshots: DataFrame) -> DataFrame:
    """Compute open connections as a percentage of ``max_connections`` for each snapshot."""
    open_count = F.coalesce(
        F.array_size(F.array_compact("sessions.pid")), F.lit(0)
    ).cast("bigint")
    return snapshots.select(
        "snapshot_id",
        "instance",
        "captured_at",
        "max_connections",
        open_count.alias("current_connections"),
        F.try_divide(100 * open_count, "max_connections")
        .cast("decimal(18,1)")
        .alias("pct_used"),
    )


def find_idle_in_transaction(snapshots: DataFrame, database: str) -> DataFrame:
    """Rank the idle-in-transaction sessions in each server's latest snapshot, longest first."""
    idle_sessions = (
        explode_latest_snapshot(snapshots, "sessions")
        .where(
            (F.col("datname") == database) & (F.col("state") == "idle in transaction")
        )
        .withColumn("idle_seconds", _seconds_in_state())
    )
    return rank_per_server(idle_sessions, F.desc_nulls_last("idle_seconds")).select(
        "instance",
        "position",
        "pid",
        "usename",
        "application_name",
        "client_addr",
        "idle_seconds",
        F.substring("query", 1, 80).alias("last_query"),
    )


def replica_lag(snapshots: DataFrame) -> DataFrame:
    """Compute each replica's latest and maximum replication lag, in WAL bytes."""
    return (
        snapshots.select("instance", "captured_at", F.inline("replicas"))
        .withColumn("lag", F.col("sent_lsn") - F.col("replay_lsn"))
        .where(F.col("lag").isNotNull())
        .groupBy("instance", "client_addr")
        .agg(
            F.count("*").alias("readings"),
            F.max("captured_at").alias("latest_at"),
            F.max(F.struct("captured_at", "lag"))["lag"].alias("latest_lag_bytes"),
            F.max("lag").alias("worst_lag_bytes"),
        )
    )
