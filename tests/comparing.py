"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from opsflow.sources.schemas import SCHEMAS_BY_TABLE


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS_BY_TABLE:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns), strict=True))


def _sort_key(row: tuple):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (math.isnan(v), float(f"{v:.9g}")) for v in row if isinstance(v, float)
    ]


def _is_close(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def assert_same_rows(got: Iterable[tuple], want: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    got = sorted(got, key=_sort_key)
    want = sorted(want, key=_sort_key)
    for got_row, want_row in zip(got, want, strict=False):
        rows_match = len(got_row) == len(want_row) and all(
            map(_is_close, got_row, want_row)
        )
        assert (
            rows_match
        ), f"got {got_row}, expected {want_row} ({len(got)} and {len(want)} rows)"
    assert len(got) == len(want), f"got {len(got)} rows, expected {len(want)}"


def _get_type_family(arrow_type: pa.DataType) -> str:
    """Return the type name without its width or precision.

    Zero-scale decimals count as integers because DuckDB returns them for integer sums.
    """
    if pa.types.is_list(arrow_type):
        return f"list of {_get_type_family(arrow_type.value_type)}"
    if pa.types.is_decimal(arrow_type) and arrow_type.scale == 0:
        return "int"
    return re.match("[a-z]+", str(arrow_type))[0]


def assert_matches_sql(
    result: DataFrame,
    sql: str,
    data_dir: str,
    presence_only_columns: Sequence[str] = (),
) -> None:
    """Assert that ``result`` matches the output of a DuckDB query.

    ``presence_only_columns`` are not compared; their values must only be non-null and non-empty.
    """
    got, want = result.toArrow(), run_sql(sql, data_dir)
    for column in presence_only_columns:
        assert all(value not in (None, "") for value in got[column].to_pylist())
    got = got.drop_columns(list(presence_only_columns))
    assert got.column_names == want.column_names
    assert list(map(_get_type_family, got.schema.types)) == list(
        map(_get_type_family, want.schema.types)
    )
    assert len(want), "no rows to compare"
    assert_same_rows(collect_rows(got), collect_rows(want))
