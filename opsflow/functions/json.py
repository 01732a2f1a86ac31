"""Strict JSON parsing: parse a string once, then extract fields with JSON type checks.

Spark's parsers are lenient enough to accept malformed messages: they ignore text after the first
value and coerce between strings and numbers. Paths use dot notation, as in ``auth.name``.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsflow.functions.logic import all_of
from opsflow.functions.text import is_full_match

_DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"


def with_json_value(
    df: DataFrame, json_col: Column | str, output_col: str = "doc"
) -> DataFrame:
    """Parse ``json_col`` into a variant column that is null unless it is exactly one JSON value.

    For duplicate keys, the last value wins. Spark only supports this through a session config,
    which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Wrap the input in a JSON array, followed by its own hash as a sentinel.
    # Any trailing content either makes the array invalid or displaces the sentinel.
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    document = F.when(is_valid, F.try_variant_get("_sealed", "$[0]", "variant"))
    # Explode a single-element array so downstream filters do not each inline the parse expression.
    return (
        df.withColumn("_sealed", F.try_parse_json(wrapped_json))
        .withColumn(output_col, F.explode(F.array(document)))
        .drop("_sealed")
    )


def with_json_object(
    df: DataFrame, json_col: str, output_col: str = "doc"
) -> DataFrame:
    """Like :func:`with_json_value`, but null unless the value is an object."""
    return with_json_value(
        df,
        F.when(F.col(json_col).rlike(_OBJECT_START_PATTERN), F.col(json_col)),
        output_col,
    )


def parse_json_objects(df: DataFrame, json_col: str, *paths: str) -> DataFrame:
    """Return the rows where ``json_col`` is a JSON object, parsed into ``doc``.

    Pass the required ``paths`` to filter out rows that cannot contain them before parsing.
    """
    parsed_df = with_json_object(df.where(may_have_fields(json_col, *paths)), json_col)
    return parsed_df.where(F.col("doc").isNotNull())


def may_have_fields(json_col: str, *paths: str) -> Column:
    """Build a cheap prefilter for raw JSON containing all ``paths``, with no false negatives."""
    keys = [
        key for path in paths for key in path.split(".") if re.fullmatch(r"\w+", key)
    ]
    has_literal_keys = all_of(F.col(json_col).contains(f'"{key}"') for key in keys)
    return has_literal_keys | F.col(json_col).contains("\\u")


def value_at(doc: Column | str, path: str = "", as_type: str = "variant") -> Column:
    """Return the value at ``path``, or ``doc`` itself for an empty path; null if missing."""
    return F.try_variant_get(doc, f"$.{path}" if path else "$", as_type)


def _typed_value_at(
    doc: Column | str, path: str, type_check: Callable[[Column], Column], as_type: str
) -> Column:
    return F.when(
        type_check(F.schema_of_variant(value_at(doc, path))),
        value_at(doc, path, as_type),
    )


def _is_number(kind: Column) -> Column:
    return F.substring_index(kind, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")


def string_at(doc: Column | str, path: str = "") -> Column:
    """Return the decoded string at ``path``, or null for any other type."""
    return _typed_value_at(doc, path, lambda kind: kind == "STRING", "string")


def number_at(doc: Column | str, path: str) -> Column:
    """Return the number at ``path`` as a double, or null for any other type."""
    return _typed_value_at(doc, path, _is_number, "double")


def integer_at(doc: Column | str, path: str) -> Column:
    """Return the number at ``path`` if it is an integer literal that fits in 64 bits, else null."""
    return _typed_value_at(doc, path, lambda kind: kind == "BIGINT", "bigint")


def integer_text_at(doc: Column | str, json_col: Column | str, field: str) -> Column:
    """Return a top-level ``field`` as a string if it is an integer literal of any length.

    The parsed ``doc`` loses the original number format, so that is read from the raw ``json_col``.
    """
    raw_value = F.from_json(json_col, StructType().add(field, "string"))[field]
    is_integer = number_at(doc, field).isNotNull() & is_full_match(
        raw_value, r"-?[0-9]+"
    )
    return F.coalesce(
        integer_at(doc, field).cast("string"), F.when(is_integer, raw_value)
    )


def numeric_text_at(doc: Column | str, path: str) -> Column:
    """Return the value at ``path`` as a string if it is a number or a plain decimal string."""
    text = value_at(doc, path, "string")
    is_number = _is_number(F.schema_of_variant(value_at(doc, path)))
    return F.when(is_number | is_full_match(text, _DECIMAL_PATTERN), text)


def array_at(doc: Column | str, path: str) -> Column:
    """Return the array at ``path``, or an empty array for any other type."""
    return F.coalesce(
        value_at(doc, path, "array<variant>"), F.array().cast("array<variant>")
    )


def extract_strings(items: Column, path: str = "") -> Column:
    """Extract the string at ``path`` from each of ``items`` in order, skipping non-strings."""
    return F.array_compact(F.transform(items, lambda item: string_at(item, path)))


def is_blank_at(doc: Column | str, path: str) -> Column:
    """Check if the value is missing, null, false, zero, or an empty string, array or object."""
    serialized = F.coalesce(F.to_json(value_at(doc, path)), F.lit("null"))
    return serialized.isin("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")
