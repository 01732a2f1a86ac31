"""Streaming evaluation of threshold alerts on metric samples."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.logic import any_of
from opsflow.functions.times import instant, shift_timestamp
from opsflow.operators.joins import join_on, union_all
from opsflow.operators.series import LOOKBACK, SERIES_KEYS, drop_missing_samples
from opsflow.operators.tasks import with_lookup_join_hint, spread, estimate_task_count
from opsflow.operators.ticks import STEP, ceil_to_tick
from opsflow.plans.alerts import evaluation
from opsflow.plans.alerts.evaluation import AlertRule, ThresholdCondition
from opsflow.session import overridden
from opsflow.sources.keyed import KeyedTable, partition_by_day
from opsflow.sources.schemas import METRIC_SAMPLES
from opsflow.sources.scratch import materialized
from opsflow.streaming.job import MergingJob

_STATES_SCHEMA = """
    rule string, series string, tick timestamp, value double, active_since timestamp, state string
"""
_KEY_COLUMNS = ("tick", "rule", "series")
_VALUE_COLUMNS = ("value", "active_since", "state")

# Target partition size for writing a day's samples. The in-memory size is many times larger.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


class AlertStateStream(MergingJob):
    """Maintains one row per rule, series and tick at which the rule is pending or firing.

    Each batch re-evaluates its series from their earliest new sample, carrying active alerts over
    from the state stored at the previous tick. In-order samples only affect the last few ticks,
    while a late sample may start, merge or split earlier active periods. Only the day partitions
    affected by the batch are read, plus any later days that a changed active period extends into.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Sequence[AlertRule]):
        super().__init__(spark, root)
        if not all(isinstance(rule.condition, ThresholdCondition) for rule in rules):
            raise ValueError("only threshold rules can be evaluated on a stream")
        self.rules = rules
        self._states = KeyedTable(
            spark,
            f"{root}/states",
            _STATES_SCHEMA,
            _KEY_COLUMNS,
            partition_by_day("tick"),
        )
        self._samples = KeyedTable(
            spark,
            f"{root}/samples",
            METRIC_SAMPLES,
            ["ts", *SERIES_KEYS],
            partition_by_day("ts"),
        )

    def merge(self, batch: DataFrame, commit_name: str) -> None:
        matching_samples = batch.where(
            any_of(rule.condition.selector for rule in self.rules)
        )
        with materialized(drop_missing_samples(matching_samples)) as new_samples:
            deduplicated = spread(
                new_samples, estimate_task_count(new_samples), *SERIES_KEYS, "ts"
            ).distinct()
            with overridden(new_samples.sparkSession, _SMALL_PARTITION_SETTINGS):
                self._samples.upsert(deduplicated, commit_name)
            affected_day = F.explode(
                F.array(
                    partition_by_day("ts"),
                    partition_by_day(shift_timestamp("ts", LOOKBACK + STEP)),
                )
            )
            start_tick = ceil_to_tick(F.min("ts"), STEP).alias("since")
            by_series = new_samples.groupBy(F.col("labels").alias("series"))
            with materialized(by_series.agg(start_tick)) as affected_series:
                self._revise(
                    with_lookup_join_hint(affected_series),
                    _collect_distinct_days(new_samples, affected_day),
                    commit_name,
                )

    def read(self, as_of: datetime) -> DataFrame:
        """Return states up to ``as_of``. Later states are provisional and assume no new samples."""
        return self._states.read().where(F.col("tick") <= instant(as_of))

    def _revise(
        self, affected_series: DataFrame, days: set[int], commit_name: str
    ) -> None:
        """Re-evaluate each series from its ``since`` tick, extending ``days`` forward as needed."""
        while days:
            required_samples = (
                self._samples.read(_with_previous_days(days))
                .transform(
                    join_on,
                    affected_series.withColumnRenamed("series", "labels"),
                    ["labels"],
                )
                .where(_is_in_lookback("ts", LOOKBACK, days))
            )
            with (
                materialized(required_samples.drop("since")) as samples,
                materialized(
                    self._revisions(samples, affected_series, days)
                ) as revisions,
            ):
                next_tick_days = _collect_distinct_days(
                    revisions, partition_by_day(shift_timestamp("tick", STEP))
                )
                if next_tick_days <= days:
                    self._states.upsert(revisions, commit_name, F.col("state").isNull())
                    return
            days = days | next_tick_days

    def _revisions(
        self, samples: DataFrame, affected_series: DataFrame, days: set[int]
    ) -> DataFrame:
        """Return state inserts, updates and deletes for ``days``. Deletes have null values."""
        breaches = join_on(
            evaluation.evaluate_threshold_rules(samples, self.rules),
            affected_series,
            ["series"],
        )
        stored = join_on(
            self._states.read(_with_previous_days(days)), affected_series, ["series"]
        )
        stored = stored.where(_is_in_lookback("tick", STEP, days))
        needs_recompute = (F.col("tick") >= F.col("since")) & partition_by_day(
            "tick"
        ).isin(days)
        current = evaluation.states(
            union_all(
                [stored.where(~needs_recompute), breaches.where(needs_recompute)]
            ),
            self.rules,
        )
        before = stored.select(*_KEY_COLUMNS, F.struct(*_VALUE_COLUMNS).alias("before"))
        after = current.select(*_KEY_COLUMNS, F.struct(*_VALUE_COLUMNS).alias("after"))
        return (
            after.join(before, list(_KEY_COLUMNS), "full")
            .where(~F.col("after").eqNullSafe(F.col("before")))
            .select(*_KEY_COLUMNS, "after.*")
        )


def _with_previous_days(days: set[int]) -> set[int]:
    return days | {day - 1 for day in days}


def _is_in_lookback(ts_col: str, lookback: timedelta, days: set[int]) -> Column:
    return (shift_timestamp(ts_col, lookback) >= F.col("since")) & (
        partition_by_day(ts_col).isin(days)
        | partition_by_day(shift_timestamp(ts_col, lookback)).isin(days)
    )


def _collect_distinct_days(df: DataFrame, day_col: Column) -> set[int]:
    return {day for (day,) in df.select(day_col).distinct().collect()}
