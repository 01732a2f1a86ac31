"""Health metrics for the secret store."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.labels import label, series_of
from opsflow.functions.numbers import band
from opsflow.operators.counters import compute_counter_rates
from opsflow.operators.joins import union_all
from opsflow.operators.series import instant_values

UNSEALED = "vault_core_unsealed"
LEASES = "vault_expire_num_leases"
LEADER_CONTACT = "vault_raft_leader_lastContact_mean"
TOKENS = "vault_token_count"
REQUESTS = "vault_core_handle_request_count"

RATE_WINDOW = timedelta(minutes=5)

# Lower bounds of the dashboard colour bands. Values below the first threshold are green.
LEASE_BANDS = {5000: "yellow", 10000: "red"}
ERROR_PCT_BANDS = {1: "yellow", 5: "red"}


def compute_request_rates(samples: DataFrame) -> DataFrame:
    """Compute the ``rate`` of each secret store request counter."""
    return compute_counter_rates(samples.where(series_of(REQUESTS)), RATE_WINDOW)


def error_ratio() -> Column:
    """Build an expression that aggregates :func:`compute_request_rates` into an error ratio.

    The ratio is null when there are no error series.
    """
    return F.try_divide(
        F.sum(F.when(label("status") == "error", F.col("rate"))), F.sum("rate")
    )


def build_overview(samples: DataFrame) -> DataFrame:
    """Aggregate the unsealed node count, gauge maxima, traffic and errors across nodes per tick.

    Metrics that no node reports are null, so missing data is not mistaken for a sealed store.
    """
    gauges = instant_values(
        samples.where(series_of(UNSEALED, LEASES, LEADER_CONTACT, TOKENS))
    )

    def get_gauge_value(metric: str) -> Column:
        return F.when(F.col("metric") == metric, F.col("value"))

    return (
        union_all([gauges, compute_request_rates(samples)])
        .groupBy("tick")
        .agg(
            F.sum(get_gauge_value(UNSEALED)).alias("unsealed_nodes"),
            F.max(get_gauge_value(LEASES)).alias("leases"),
            F.max(get_gauge_value(TOKENS)).alias("tokens"),
            F.max(get_gauge_value(LEADER_CONTACT)).alias("leader_contact_ms"),
            F.sum("rate").alias("request_rate"),
            (100 * error_ratio()).alias("error_pct"),
        )
        .withColumn("lease_band", band(F.col("leases"), "green", LEASE_BANDS))
        .withColumn("error_band", band(F.col("error_pct"), "green", ERROR_PCT_BANDS))
    )


def compute_rate_by_operation(samples: DataFrame) -> DataFrame:
    """Compute requests per second for each operation and tick."""
    by_operation = compute_request_rates(samples).groupBy(
        label("operation").alias("operation"), "tick"
    )
    return by_operation.agg(F.sum("rate").alias("request_rate"))
