"""Alert rule definition, evaluation and routing.

A rule is *pending* from the first tick at which its condition is true for a series, and *firing*
once it has been continuously true for ``hold``. A false or missing value ends the episode.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.labels import label
from opsflow.functions.logic import any_of, lookup_value
from opsflow.functions.times import to_micros, shift_timestamp
from opsflow.operators.episodes import merge_consecutive_ticks, with_active_since
from opsflow.operators.joins import union_all
from opsflow.operators.period import ALL_TIME, Period
from opsflow.operators.series import LOOKBACK, find_absent_ticks, instant_values
from opsflow.operators.tagging import tag_matches
from opsflow.operators.ticks import STEP
from opsflow.plans.triage.usage import aggregate_per_tick
from opsflow.session import overridden
from opsflow.sources.scratch import materialize

_SUBJECT_LABELS = (
    "namespace",
    "pod",
    "container",
    "deployment",
    "job_name",
    "dag_id",
    "policy",
)
_NUM_METRIC_BUCKETS = 16
_SAMPLES_PER_FILE = 60_000


@dataclass(frozen=True)
class ThresholdCondition:
    """A predicate on each selected series' current ``value``. All such rules share one pass."""

    selector: Column
    test: Column


@dataclass(frozen=True)
class AbsenceCondition:
    """True when no selected series has a value, within the time range of the stored samples."""

    selector: Column


@dataclass(frozen=True)
class SampleCondition:
    """A custom condition: ``holds`` maps the selected samples to each ``tick`` where it is true.

    If the output includes ``labels``, episodes are tracked per label set. An optional ``value``
    column contains the measurement. No tick may depend on samples older than ``lookback``.
    """

    selector: Column
    holds: Callable[[DataFrame], DataFrame]
    lookback: timedelta = timedelta(minutes=10)


@dataclass(frozen=True)
class DecisionCondition:
    """Like :class:`SampleCondition`, on the triage decision log after ``aggregate_per_tick``."""

    holds: Callable[[DataFrame], DataFrame]
    lookback: timedelta = timedelta(days=1)


@dataclass(frozen=True)
class AlertRule:
    """An alert condition, how long it must hold before firing, and its notification details."""

    name: str
    problem: str
    severity: str
    hold: timedelta
    condition: (
        ThresholdCondition | AbsenceCondition | SampleCondition | DecisionCondition
    )
    lower_is_worse: bool = False


@dataclass(frozen=True)
class AlertRoutes:
    """Notification receivers for firing alerts, by severity."""

    by_severity: Mapping[str, str] = field(
        default_factory=lambda: {"critical": "pagerduty-oncall"}
    )
    default: str = "slack-warnings"


def evaluate_threshold_rules(
    samples: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Return ``rule``, ``series``, ``tick`` and ``value`` for each threshold breach."""
    values = instant_values(
        samples.where(any_of(rule.condition.selector for rule in rules))
    )
    predicates = {
        rule.name: rule.condition.selector & rule.condition.test for rule in rules
    }
    return tag_matches(values, predicates, "rule").select(
        "rule", F.col("labels").alias("series"), "tick", "value"
    )


def _materialize_by_metric(samples: DataFrame) -> DataFrame:
    """Materialize samples bucketed by metric hash, so each rule can skip unrelated files.

    Each task keeps one file writer open per bucket to avoid sorting its input.

    Rows per file are capped because a task that feeds a wide shuffle buffers all its output rows.
    With the default split size and file open cost, Spark assigns at most 32 files to a task, which
    bounds its row count regardless of the compression ratio.
    """
    bucketed = samples.withColumn(
        "_shelf", F.pmod(F.xxhash64("metric"), _NUM_METRIC_BUCKETS)
    )
    write_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(_NUM_METRIC_BUCKETS + 1),
        "spark.sql.files.maxRecordsPerFile": str(_SAMPLES_PER_FILE),
    }
    with overridden(samples.sparkSession, write_conf):
        return materialize(bucketed, ["_shelf"]).drop("_shelf")


def _evaluate_conditions(
    rules: Sequence[AlertRule],
    samples: DataFrame | None,
    decisions: DataFrame | None,
    period: Period,
) -> Iterator[DataFrame]:
    """Yield DataFrames of the ticks at which each ``rule`` holds, valid only within ``period``."""
    if len({rule.name for rule in rules}) != len(rules) or not rules:
        raise ValueError("expected one or more rules, each with a name of its own")

    def get_input_period(conditions: Sequence) -> Period:
        return period.looking_back(
            max(getattr(c, "lookback", LOOKBACK) for c in conditions)
        )

    # Scan each table once and share the result across all rules.
    rule_samples = decision_totals = None
    if sample_conditions := [
        r.condition for r in rules if not isinstance(r.condition, DecisionCondition)
    ]:
        selected = samples.where(
            any_of(condition.selector for condition in sample_conditions)
        )
        rule_samples = _materialize_by_metric(
            get_input_period(sample_conditions).of(selected, "ts")
        )
    if decision_conditions := [
        r.condition for r in rules if isinstance(r.condition, DecisionCondition)
    ]:
        decision_totals = materialize(
            aggregate_per_tick(
                get_input_period(decision_conditions).of(decisions, "created_at")
            )
        )
    if threshold_rules := [
        rule for rule in rules if isinstance(rule.condition, ThresholdCondition)
    ]:
        yield evaluate_threshold_rules(rule_samples, threshold_rules)
    for rule in rules:
        match rule.condition:
            case AbsenceCondition(selector):
                ticks = find_absent_ticks(rule_samples.where(selector), tested=samples)
                ticks = ticks.withColumn("value", F.lit(1))
            case SampleCondition(selector, evaluate):
                ticks = evaluate(rule_samples.where(selector))
            case DecisionCondition(evaluate):
                ticks = evaluate(decision_totals)
            case _:
                continue
        series = F.col("labels") if "labels" in ticks.columns else F.lit("")
        yield ticks.withColumns({"rule": F.lit(rule.name), "series": series})


def _to_tick_ranges(ticks: DataFrame) -> DataFrame:
    end_tick = F.col("through" if "through" in ticks.columns else "tick")
    value = (F.col("value") if "value" in ticks.columns else F.lit(None)).cast("double")
    return ticks.select(
        "rule", "series", "tick", end_tick.alias("through"), value.alias("value")
    )


def _earliest_fire_time(start_col: str, rules: Sequence[AlertRule]) -> Column:
    hold_micros = lookup_value(
        "rule", {rule.name: to_micros(rule.hold) for rule in rules}
    )
    return F.timestamp_micros(F.unix_micros(start_col) + hold_micros)


def compute_episodes(
    rules: Sequence[AlertRule],
    samples: DataFrame | None = None,
    decisions: DataFrame | None = None,
    begun: Period = ALL_TIME,
) -> DataFrame:
    """Return the first tick, last tick and fire time of each episode starting in ``begun``."""
    ticks = _evaluate_conditions(
        rules, samples, decisions, begun.open_ended().looking_back(STEP)
    )
    episodes = merge_consecutive_ticks(
        union_all(map(_to_tick_ranges, ticks)), ["rule", "series"]
    )
    fire_time = _earliest_fire_time("first_tick", rules)
    return begun.of(episodes, "first_tick").select(
        "rule",
        "series",
        F.col("first_tick").alias("pending_at"),
        F.col("last_tick").alias("last_at"),
        F.when(fire_time <= F.col("last_tick"), fire_time).alias("fired_at"),
        lookup_value("rule", {rule.name: rule.severity for rule in rules}).alias(
            "severity"
        ),
    )


def measure_fired_episodes(
    rules: Sequence[AlertRule],
    samples: DataFrame | None = None,
    decisions: DataFrame | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Return the value at fire time, worst value and summary per episode fired in ``period``."""
    eval_period = period.open_ended().looking_back(
        max(rule.hold for rule in rules) + STEP
    )
    ticks = union_all(
        map(
            _to_tick_ranges,
            _evaluate_conditions(rules, samples, decisions, eval_period),
        )
    )
    lower_is_worse = F.col("rule").isin(
        [rule.name for rule in rules if rule.lower_is_worse]
    )
    tick_until_fired = F.when(F.col("tick") <= F.col("fired_at"), F.col("tick"))
    summary = F.format_string(
        "%s (measured: %.6g)", _format_summary(rules), "fired_value"
    )
    return (
        with_active_since(ticks, ["rule", "series"])
        .withColumn("fired_at", _earliest_fire_time("active_since", rules))
        .transform(period.of, "fired_at")
        .groupBy("rule", "series", "fired_at")
        .agg(
            F.max_by("value", tick_until_fired).alias("fired_value"),
            F.when(lower_is_worse, F.min("value"))
            .otherwise(F.max("value"))
            .alias("worst_value"),
            F.max("through").alias("last_at"),
        )
        .where(F.col("fired_at") <= F.col("last_at"))
        .drop("last_at")
        .withColumn("summary", summary)
    )


def states(ticks: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Add ``active_since`` and ``state`` to the ticks at which rules hold."""
    state = F.when(
        F.col("tick") >= _earliest_fire_time("active_since", rules), "firing"
    ).otherwise("pending")
    return with_active_since(ticks, ["rule", "series"]).withColumn("state", state)


def _format_summary(rules: Sequence[AlertRule]) -> Column:
    """Format the rule's problem description followed by the affected resources."""
    subjects = [
        F.concat(F.lit(f"{name} "), F.nullif(label(name, "series"), F.lit("")))
        for name in _SUBJECT_LABELS
    ]
    problem = lookup_value("rule", {rule.name: rule.problem for rule in rules})
    return F.concat_ws(", ", problem, *subjects)


def build_notifications(
    episodes: DataFrame, rules: Sequence[AlertRule], routes: AlertRoutes
) -> DataFrame:
    """Return one row per fired episode, with its receiver and a summary of affected resources."""
    receiver = F.coalesce(
        lookup_value("severity", routes.by_severity), F.lit(routes.default)
    )
    return episodes.where(F.col("fired_at").isNotNull()).select(
        "rule",
        "series",
        "fired_at",
        shift_timestamp("last_at", STEP).alias("resolved_at"),
        "severity",
        receiver.alias("receiver"),
        _format_summary(rules).alias("summary"),
    )
