"""Test time-series operators against worked examples and brute-force implementations."""

from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from opsflow.operators.asof import (
    build_validity_intervals,
    get_latest_records,
    sum_as_of,
)
from opsflow.operators.counters import compute_counter_rates, compute_window_stats
from opsflow.operators.episodes import merge_consecutive_ticks
from opsflow.operators.series import (
    find_absent_ticks,
    pair_consecutive_points,
    histogram_quantiles,
    instant_values,
)
from opsflow.operators.ticks import WindowGrid, sliding_sums
from tests.building import at
from tests.comparing import assert_same_rows, collect_rows

MINUTE = timedelta(minutes=1)


def t(seconds: float):
    return at("2026-01-01") + timedelta(seconds=seconds)


@pytest.fixture
def series(table):
    """Build metric samples, including duplicates, from ``{seconds: value}`` per label set."""

    def build(**by_labels: dict):
        rows = [
            ("m", k, t(s), v)
            for k, points in by_labels.items()
            for s, v in points.items()
        ]
        return table("metric_samples", rows + rows[::3])

    return build


def generate_bursty_counter(seed: int) -> dict[int, float]:
    rng, now, value, points = Random(seed), 0, 0.0, {}
    for _ in range(400):
        now += rng.choice([1, 1, 29, 30, 30, 45, 300, 3601])
        value = rng.choice([value] * 9 + [0.0]) + rng.choice([0, 3.5])
        points[now] = value
    return points


@pytest.mark.parametrize(
    ("values", "increase"),
    [((100, 115, 130, 145), 60), ((100, 115, 5, 20), 140 / 3), ((3, 18, 33, 48), 48)],
    ids=["steady", "reset", "not stretched below zero"],
)
def test_increase_is_extrapolated_to_window_boundaries(series, values, increase):
    rates = compute_counter_rates(
        series(a=dict(zip((15, 30, 45, 60), values, strict=True))), MINUTE
    )
    by_tick = {
        tick: rest for tick, *rest in collect_rows(rates, "tick", "increase", "rate")
    }
    assert by_tick[t(60)] == pytest.approx([increase, increase / 60])


def test_extrapolation_to_distant_boundary_is_capped_at_half_interval(series):
    rates = compute_counter_rates(series(a={39: 100, 49: 110}), MINUTE)
    assert dict(collect_rows(rates, "tick", "increase"))[t(60)] == pytest.approx(20)


def test_small_increase_retains_precision_after_large_increase(series):
    stats = compute_window_stats(series(a={30: 0, 60: 5e11, 90: 0, 120: 1e-6}), MINUTE)
    assert dict(collect_rows(stats, "tick", "growth"))[t(120)] == 1e-6


def test_outlier_affects_only_windows_containing_it(series):
    stats = compute_window_stats(
        series(a={30: 1, 60: 1e300, 90: 2, 120: 3, 150: 1}), MINUTE
    )
    assert sorted(collect_rows(stats, "tick", "growth"))[2:] == [
        (t(120), 1),
        (t(150), 1),
    ]


@pytest.mark.parametrize(
    ("span", "step"), [(30, 30), (300, 30), (90, 45), (86400, 3600)]
)
def test_window_stats_match_brute_force(series, span, step):
    points = generate_bursty_counter(span)
    expected = []
    for tick in range(0, max(points) + span + step, step):
        values = [
            value for second, value in points.items() if tick - span < second <= tick
        ]
        if pairs := list(pairwise(values)):
            growth = sum(b if b < a else b - a for a, b in pairs)
            expected.append(
                (t(tick), len(pairs), sum(a != b for a, b in pairs), growth, values[0])
            )
    stats = compute_window_stats(
        series(a=points), timedelta(seconds=span), timedelta(seconds=step)
    )
    assert_same_rows(
        collect_rows(stats, "tick", "pairs", "changes", "growth", "first_value"),
        expected,
    )


def test_each_sample_is_paired_with_next_sample(series):
    samples = generate_bursty_counter(5)
    points = [
        {"us": int(t(s).timestamp()) * 10**6, "value": v} for s, v in samples.items()
    ]
    paired = pair_consecutive_points(series(a=samples))
    assert_same_rows(collect_rows(paired, "point", "next"), pairwise([*points, None]))


def test_instant_values_use_five_minute_lookback_and_skip_nan(series):
    values = instant_values(series(a={3540: 1, 3570: float("nan"), 3599: 2, 3600: 3}))
    expected = [(t(3540), 1), (t(3570), 1)] + [(t(s), 3) for s in range(3600, 3900, 30)]
    assert sorted(collect_rows(values, "tick", "value")) == expected


def test_absent_ticks_are_bounded_by_first_and_last_sample(series):
    absent = find_absent_ticks(
        series(a={60: 1, 390: float("nan")}), series(other={1: 0, 419: 0})
    )
    assert sorted(collect_rows(absent)) == [
        (t(second), t(second)) for second in (30, 360, 390)
    ]


def test_multi_decade_gap_merges_into_single_episode(series):
    absent = find_absent_ticks(series(a={60: 1}), series(other={-1.5e9: 0, 60: 0}))
    episodes = merge_consecutive_ticks(absent.withColumn("k", F.lit(1)), ["k"])
    assert collect_rows(episodes) == [(1, t(-1.5e9), t(30))]


def test_missing_tick_ends_episode(table):
    rows = [(1, t(s), t(s)) for s in (0, 30, 60, 120)] + [(2, t(90), t(90))]
    ticks = table("k int, tick timestamp, through timestamp", rows)
    expected = [(1, t(0), t(60)), (1, t(120), t(120)), (2, t(90), t(90))]
    assert sorted(collect_rows(merge_consecutive_ticks(ticks, ["k"]))) == expected


def test_sliding_sums_match_brute_force(table):
    points = {
        second: int(value) for second, value in generate_bursty_counter(6).items()
    }
    df = table(
        "ts timestamp, v int", [(t(s), v) for s, v in points.items()] + [(None, 1)]
    )
    windows = {
        tick: [value for second, value in points.items() if tick - 600 < second <= tick]
        for tick in range(0, max(points) + 630, 30)
    }
    expected = [
        (t(tick), len(values), sum(values))
        for tick, values in windows.items()
        if values
    ]
    sums = sliding_sums(df, "ts", {"v": F.col("v")}, WindowGrid(10 * MINUTE))
    assert_same_rows(collect_rows(sums), expected)


def test_window_duration_must_be_multiple_of_step():
    with pytest.raises(ValueError, match="multiple"):
        WindowGrid(timedelta(seconds=45))


def test_histogram_quantiles(table):
    inf = float("inf")
    histograms = {
        "inside": {0.1: 50, 0.5: 90, 1: 100, inf: 100},
        "first bucket": {2: 100, inf: 100},
        "dip": {1: 90, 2: 80, 3: 100, inf: 99},
        "beyond": {1: 10, inf: 100},
        "idle": {1: 0, inf: 0},
        "no top": {1: 10},
        "only top": {inf: 10},
    }
    rows = [
        (name, *bucket)
        for name, buckets in histograms.items()
        for bucket in buckets.items()
    ]
    buckets = table("name string, bound double, total double", rows)
    expected = [0.75, 1.9, 2.5, 1.0, None, None, None]
    result = histogram_quantiles(buckets, ["name"], {"p95": 0.95})
    assert_same_rows(collect_rows(result), zip(histograms, expected, strict=True))


def test_sum_as_of_matches_brute_force(series, table):
    points = {name: generate_bursty_counter(seed) for seed, name in enumerate("abc")}
    query_times = {
        second + delay for second in points["a"] for delay in (0, 17, 299, 300)
    }
    queries = table(
        "metric string, at timestamp", [("m", t(second)) for second in query_times]
    )

    def compute_total(now: int) -> float | None:
        recent = [
            [v for s, v in samples.items() if now - 300 < s <= now]
            for samples in points.values()
        ]
        return sum(values[-1] for values in recent if values) if any(recent) else None

    intervals = build_validity_intervals(series(**points))
    totals = sum_as_of(queries, intervals, ["metric"], {"total": F.col("value")})
    assert_same_rows(
        collect_rows(totals, "at", "total"),
        [(t(now), compute_total(now)) for now in query_times],
    )


def test_latest_records_match_brute_force(table):
    rng = Random(7)
    records = [
        (rng.randrange(2), rng.randrange(400), rng.choice("ab")) for _ in range(200)
    ]
    records += [(0, 100, "flood")] * 50
    queries = [(key, second) for key in (0, 1, 2) for second in range(0, 450, 3)]

    def get_latest_texts(key: int, now: int) -> list[str]:
        matches = sorted(
            (-s, text) for k, s, text in records if k == key and now - 30 < s <= now
        )
        return [text for _, text in matches[:5]]

    result = get_latest_records(
        table("k int, at timestamp", [(key, t(second)) for key, second in queries]),
        table(
            "k int, ts timestamp, text string",
            [(k, t(s), text) for k, s, text in records],
        ),
        ["k"],
        "text",
        timedelta(seconds=30),
        5,
    )
    assert_same_rows(
        collect_rows(result),
        [(key, t(now), get_latest_texts(key, now)) for key, now in queries],
    )


@pytest.mark.parametrize("corrupt", [1e300, float("inf")])
@pytest.mark.parametrize("step", [timedelta(seconds=30), timedelta(minutes=1)])
def test_corrupt_sample_does_not_affect_later_windows(table, corrupt, step):
    values = {
        0: 1,
        1: corrupt,
        2: 1,
        **dict.fromkeys(range(3, 25), 1e12),
        25: 3e12,
        26: 5e11,
    }
    start = at("2026-07-01")
    rows = [
        ("m", "", start + timedelta(minutes=n), value) for n, value in values.items()
    ]
    stats = compute_window_stats(
        table("metric_samples", rows * 2), timedelta(minutes=5), step
    )
    assert (
        dict(collect_rows(stats, "tick", "growth"))[start + timedelta(minutes=26)]
        == 2.5e12
    )
