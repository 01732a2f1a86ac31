"""Helpers for building small test tables from Python rows."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsflow.clock import DEFAULT_AS_OF
from opsflow.sources.schemas import SCHEMAS_BY_TABLE


def at(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def ago(**duration: float) -> datetime:
    """Return the default as-of time minus a duration given as ``timedelta`` keyword arguments."""
    return DEFAULT_AS_OF - timedelta(**duration)


def entries(**pairs: str | None) -> list[dict]:
    """Build a list of key/value entries, replacing underscores in keys with hyphens."""
    return [
        {"key": key.replace("_", "-"), "value": value} for key, value in pairs.items()
    ]


def build_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from rows and a table name or DDL schema. Omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS_BY_TABLE.get(schema, schema))
    )
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }

    def to_record(row) -> dict:
        items = (
            row.items()
            if isinstance(row, Mapping)
            else zip(arrow_schema.names, row, strict=False)
        )
        return {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in items
        }

    return pa.Table.from_pylist([to_record(row) for row in rows], arrow_schema)


def write_tables(folder: Path, rows_by_table: Mapping[str, Iterable]) -> str:
    """Write each table as ``<folder>/<name>.parquet``."""
    for name, rows in rows_by_table.items():
        pq.write_table(build_arrow_table(name, rows), Path(folder) / f"{name}.parquet")
    return str(folder)


def write_inbox_file(inbox: Path, table_name: str, rows: Iterable) -> str:
    """Write rows to a new Parquet file in a stream's input directory."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows), inbox / f"{uuid4().hex}.parquet"
    )
    return str(inbox)
