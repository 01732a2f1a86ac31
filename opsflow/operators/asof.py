"""As-of (point-in-time) joins and aggregations.

A range join would compare every query row with every nearby record of its key. Instead, queries and
records are sorted into one timeline per key and time bucket, and resolved in a single pass.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.times import to_micros, period_index, shift_timestamp
from opsflow.operators.bounds import get_min_max
from opsflow.operators.joins import join_on, union_all
from opsflow.operators.ranking import top_k_per_group
from opsflow.operators.series import LOOKBACK, SERIES_KEYS, pair_consecutive_points
from opsflow.operators.ticks import explode_interval_bounds, tick_to_timestamp

_TIME_BUCKET_SIZE = timedelta(minutes=1)


def _explode_time_buckets(
    start: Column | str, end: Column | str, size: timedelta
) -> Column:
    return F.explode(F.sequence(period_index(start, size), period_index(end, size)))


def filter_to_lookback_range(
    records: DataFrame, queries: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Filter records to the queries' time range plus ``lookback``, using predicate pushdown."""
    earliest, latest = (
        F.lit(bound).cast("timestamp") for bound in get_min_max(queries, "at")
    )
    return records.where(
        (F.col("ts") > shift_timestamp(earliest, -lookback)) & (F.col("ts") <= latest)
    )


def build_validity_intervals(
    samples: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each sample with its validity interval ``[since, until)``.

    A sample's ``value`` is valid until the next sample of its series, for at most ``lookback``.
    """
    valid_until = F.least("next.us", F.col("point.us") + to_micros(lookback))
    return pair_consecutive_points(samples).select(
        *SERIES_KEYS,
        "point.value",
        F.timestamp_micros("point.us").alias("since"),
        F.timestamp_micros(valid_until).alias("until"),
    )


def join_intervals_as_of(
    queries: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each distinct combination of ``keys`` and ``at`` to the intervals valid at that time.

    An interval is compared only with the query timestamps in the one-minute buckets it overlaps.
    """
    lookups = queries.select(
        *keys, "at", period_index("at", _TIME_BUCKET_SIZE).alias("slice")
    ).distinct()
    buckets = _explode_time_buckets(
        "since", shift_timestamp("until", -timedelta.resolution), _TIME_BUCKET_SIZE
    )
    joined = intervals.withColumn("slice", buckets).join(lookups, [*keys, "slice"])
    return joined.where(
        (F.col("since") <= F.col("at")) & (F.col("at") < F.col("until"))
    )


def sum_as_of(
    queries: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum each measure over the intervals valid at ``at``, per combination of ``keys`` and ``at``.

    A total is null if no valid interval has a value for that measure. Values are added at the start
    of an interval and subtracted at its end, which is exact only for integers; see
    :func:`join_intervals_as_of`.
    """
    bucket_keys = [*keys, "slice"]
    lookups = (
        queries.select(
            *keys, "at", period_index("at", _TIME_BUCKET_SIZE).alias("slice")
        )
        .dropna()
        .distinct()
        .withColumn("asked", F.lit(True))
    )
    buckets = _explode_time_buckets(
        "since", shift_timestamp("until", -timedelta.resolution), _TIME_BUCKET_SIZE
    )
    bucketed = intervals.withColumns(dict(measures)).select(
        *keys, "since", "until", *measures, buckets.alias("slice")
    )
    sign = F.col("sign")
    delta_exprs = {
        **{name: F.col(name) * sign for name in measures},
        **{f"{name}_spans": F.when(F.col(name).isNotNull(), sign) for name in measures},
    }
    clipped_start = F.greatest(
        "since", tick_to_timestamp(F.col("slice"), _TIME_BUCKET_SIZE)
    )
    clipped_end = F.least(
        "until", tick_to_timestamp(F.col("slice") + 1, _TIME_BUCKET_SIZE)
    )
    deltas = (
        join_on(
            bucketed, lookups.select(*bucket_keys).distinct(), bucket_keys, "left_semi"
        )
        .select("*", explode_interval_bounds(clipped_start, clipped_end))
        .groupBy(*bucket_keys, "at")
        .agg(*[F.sum(delta).alias(name) for name, delta in delta_exprs.items()])
    )
    running_window = Window.partitionBy(*bucket_keys).orderBy("at")
    totals = [
        F.when(F.col(f"{name}_spans") > 0, F.col(name)).alias(name) for name in measures
    ]
    return (
        union_all([deltas, lookups])
        .withColumns({name: F.sum(name).over(running_window) for name in delta_exprs})
        .where("asked")
        .select(*keys, "at", *totals)
    )


def get_latest_records(
    queries: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    column: str,
    lookback: timedelta,
    k: int,
) -> DataFrame:
    """Return the latest ``k`` records in (at - lookback, at] for each ``keys`` and ``at``.

    ``latest`` is an array of their ``column`` values, ordered by ``ts`` descending, then by value.
    """
    bucket_size = lookback / 10
    queries = queries.select(*keys, "at").dropna()
    lookups = queries.distinct().withColumn(
        "slice",
        _explode_time_buckets(shift_timestamp("at", -lookback), "at", bucket_size),
    )
    records = filter_to_lookback_range(
        records.select(*keys, "ts", column), queries, lookback
    )
    candidates = top_k_per_group(records, [*keys, "ts"], [F.col(column)], k).select(
        *keys,
        "ts",
        period_index("ts", bucket_size).alias("slice"),
        F.struct((-F.unix_micros("ts")).alias("age"), column, "ts").alias("record"),
    )
    # Number records newest first. Each query takes the number of the last record newer than it and
    # matches the next k. Records that match no query are dropped before collect_list.
    bucket_window = Window.partitionBy(*keys, "slice")
    running_window = bucket_window.orderBy(
        F.coalesce("ts", "at").desc(), F.col("at").asc_nulls_last(), "record"
    ).rowsBetween(Window.unboundedPreceding, 0)
    is_query = F.col("at").isNotNull()
    next_k_window = bucket_window.orderBy("number").rangeBetween(1, k)
    per_bucket = (
        union_all([candidates, lookups])
        .withColumn("number", F.count("ts").over(running_window))
        .withColumn(
            "asked_from", F.max(F.when(is_query, F.col("number"))).over(running_window)
        )
        .where(F.col("number") <= F.col("asked_from") + k)
        .withColumn("found", F.collect_list("record").over(next_k_window))
        .where(is_query)
    )
    merged = per_bucket.groupBy(*keys, "at").agg(
        F.flatten(F.collect_list("found")).alias("found")
    )
    recent = F.filter(
        "found", lambda record: record["ts"] > shift_timestamp("at", -lookback)
    )
    return merged.select(
        *keys, "at", F.slice(F.sort_array(recent), 1, k)[column].alias("latest")
    )
