"""Edge cases for column expressions. The malformed JSON inputs are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from opsflow.functions import json
from opsflow.functions.labels import deduplicate_entries, first_value, label, last_value
from opsflow.functions.numbers import band, parse_quantity, format_bytes
from opsflow.functions.text import strip, strip_code_fence
from opsflow.functions.times import instant, utc_date, week_start
from opsflow.sources.schemas import MAP_ENTRIES_TYPE
from tests.building import at, entries
from tests.comparing import collect_rows


@pytest.fixture
def check(table):
    """Return a helper that checks an expression over ``x`` against ``{input: expected}`` cases."""

    def assert_cases(data_type: str, expression, cases: dict, prepare=lambda df: df):
        input_df = prepare(table(f"x {data_type}", [(x,) for x in cases]))
        assert dict(collect_rows(input_df.select("x", expression.alias("y")))) == cases

    return assert_cases


def parsed(df):
    return json.with_json_object(df, "x")


def test_parser_accepts_only_a_single_strict_json_object(check):
    rejected = [
        None,
        "",
        "null",
        "[{}]",
        "{",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
    ]
    rejected += [
        '{"a": "\t"}',
        "{} x",
        "{}{}",
        "{}]",
        "{},0]",
        '{},{"a": 1}',
        "{} // c",
        "\xa0{}",
    ]
    cases = dict.fromkeys(rejected, False) | {"{}": True, ' \r\n\t{"a": [1]} ': True}
    check("string", F.col("doc").isNotNull(), cases, parsed)


def test_duplicate_json_keys_use_last_value_at_any_depth(check):
    cases = {'{"a": {"b": 1, "b": 2}}': 2, '{"a": {"b": 1}, "a": {}}': None}
    check("string", json.integer_at("doc", "a.b"), cases, parsed)


def test_json_accessors_do_not_coerce_types(check):
    values = [
        getter("doc", "a")
        for getter in (json.string_at, json.number_at, json.integer_at)
    ]
    values.append(json.integer_text_at("doc", "x", "a"))
    non_null_flags = F.array(*[value.isNotNull().cast("int") for value in values])
    cases = {
        '"7"': [1, 0, 0, 0],
        "7": [0, 1, 1, 1],
        "7.0": [0, 1, 0, 0],
        "7e0": [0, 1, 0, 0],
        "9223372036854775808": [0, 1, 0, 1],
        "true": [0, 0, 0, 0],
        "null": [0, 0, 0, 0],
        "[7]": [0, 0, 0, 0],
    }
    check(
        "string",
        non_null_flags,
        {f'{{"a": {value}}}': expected for value, expected in cases.items()},
        parsed,
    )


def test_json_prefilter_keeps_escaped_keys(table):
    lines_df = table("x string", [('{"\\u0061": 1}',), ('{"a": 2}',), ('{"b": 3}',)])
    values_df = json.parse_json_objects(lines_df, "x", "a").select(
        json.integer_at("doc", "a")
    )
    assert sorted(collect_rows(values_df)) == [(1,), (2,)]


def test_label_extracts_value_from_series_labels(check):
    cases = {
        "a=1,b=2": "1",
        "a=1,a=2": "2",
        "a=1,a": "1",
        "ba=1": "",
        "b=a=1": "",
        "a=x=y": "x=y",
    }
    check("string", label("a", "x"), cases | {"": ""})


def test_map_entry_lookup_and_deduplication(table):
    pairs = [
        *entries(b="1", a="2"),
        None,
        {"key": None, "value": "3"},
        *entries(b=None),
    ]
    columns = (
        first_value("x", "b"),
        last_value("x", "b"),
        deduplicate_entries(F.col("x")),
    )
    result_df = (
        table(f"x {MAP_ENTRIES_TYPE}", [(pairs,), (None,)])
        .select(*columns)
        .toDF("a", "b", "c")
    )
    assert collect_rows(result_df) == [
        ("1", None, entries(a="2", b=None)),
        (None, None, []),
    ]


def test_strip_removes_unicode_whitespace(check):
    cases = {
        "\xa0\t a b\u3000\x85\n": "a b",
        "\u200ba\x1f": "\u200ba\x1f",
        " ": "",
        None: None,
    }
    check("string", strip("x"), cases)


def test_strip_code_fence(check):
    cases = {
        " ```json\n{}\n``` a ```": "{}",
        "```JSON 1```": "JSON 1",
        "```1": "1",
        "``````": "",
    }
    check("string", strip_code_fence(F.col("x")), cases | {"a ```1```": "a ```1```"})


def test_parse_quantity(check):
    valid_cases = {
        "250m": 0.25,
        "1.5Gi": 1.5 * 2**30,
        "500M": 5e8,
        "2": 2.0,
        "1k": 1000.0,
    }
    invalid_cases = dict.fromkeys(["", "Mi", "-1", "1K", "1e3", "1 m", "1\n", None])
    check("string", parse_quantity(F.col("x")), valid_cases | invalid_cases)


def test_format_bytes(check):
    cases = {
        10239: "10239 bytes",
        10240: "10 kB",
        10751: "10 kB",
        10752: "11 kB",
        None: None,
    }
    cases |= {10485247: "10239 kB", 10485248: "10 MB", 2**63 - 1: "8388608 TB"}
    check("bigint", format_bytes(F.col("x")), cases)


def test_band_lower_bound_is_inclusive(check):
    colours = band(F.col("x"), "green", {14.4: "red", 1: "yellow"})
    check("double", colours, {0.99: "green", 1.0: "yellow", 14.4: "red", None: None})


def test_dates_and_weeks_are_utc(check):
    wednesday = date(2026, 7, 8)
    epoch = date(1970, 1, 1)
    end_of_week = at("2026-07-15") - timedelta.resolution
    check(
        "timestamp",
        utc_date("x"),
        {at("1969-12-31T23:59:59"): epoch - timedelta(days=1)},
    )
    week_cases = {at("2026-07-08"): wednesday, end_of_week: wednesday}
    check("timestamp", week_start(utc_date("x"), wednesday.weekday()), week_cases)


def test_instant_normalizes_dates_and_datetimes_to_utc(spark):
    paris_time = datetime(2026, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    timestamps = F.array(
        *map(instant, (date(2026, 1, 1), datetime(2026, 1, 1), paris_time))
    )
    assert collect_rows(spark.range(1).select(timestamps)) == [
        ([at("2026-01-01")] * 3,)
    ]
