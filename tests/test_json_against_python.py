"""Compare the strict JSON parser with Python's on synthetic, deliberately corrupted inputs."""

import json
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from random import Random

from pyspark.sql import functions as F

from opsflow.functions import json as strict
from tests.comparing import collect_rows


def is_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_fuzzed_json_validation_matches_python(table):
    original = '{"a": [1, -2.5e3, true, null], "b": {"c": "x\\n\\u00e9🦷"}, "": 0}'
    tokens = [*"{}[]\",:\\ \t\n\f\0\xa0019eE+-.'/u", "", "", "NaN", "null", "{}"]
    rng, texts = Random(8), set()
    for _ in range(20_000):
        text = original
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randint(0, 2) :]
            )
        texts.add(text)
    parsed_df = strict.with_json_object(
        table("text string", [(text,) for text in texts]), "text"
    )
    results = collect_rows(parsed_df.select("text", F.col("doc").isNotNull()))
    assert sum(accepted for _, accepted in results) > 500
    assert [
        text for text, accepted in results if accepted != is_json_object(text)
    ] == []


def test_numbers_preserve_type_and_value_across_notations(table):
    integer_parts = [
        "0",
        "7",
        "100",
        "99999999",
        str(2**63 - 1),
        str(2**63),
        str(10**20),
        "9" * 38,
    ]
    fractional_parts = ["", ".0", ".005", ".995", ".00001", ".004999999999999999999"]
    exponents = ["", "e0", "E+2", "e-400", "e400"]
    numbers = map(
        "".join, product(["", "-"], integer_parts, fractional_parts, exponents)
    )
    input_df = table("text string", [(f'{{"n": {number}}}',) for number in numbers])
    parsed_df = strict.with_json_object(input_df, "text").select(
        "text",
        strict.number_at("doc", "n").alias("number"),
        strict.integer_at("doc", "n").alias("integer"),
        strict.integer_text_at("doc", "text", "n").alias("digits"),
        strict.is_blank_at("doc", "n").alias("blank"),
        strict.numeric_text_at("doc", "n").try_cast("decimal(10,2)").alias("money"),
    )
    for text, number, integer, digits, blank, money in collect_rows(parsed_df):
        value = json.loads(text)["n"]
        exact = Decimal(text[6:-1])
        assert (number, blank) == (float(value), value == 0), text
        fits_bigint = isinstance(value, int) and -(2**63) <= value < 2**63
        assert integer == (value if fits_bigint else None), text
        assert digits == (str(value) if isinstance(value, int) else None), text
        if "e" not in text.lower():
            in_range = abs(exact) < Decimal("99999999.995")
            assert money == (
                exact.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
            )
