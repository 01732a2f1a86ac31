"""JDBC source for claims in the application database."""

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from opsflow.clock import to_utc
from opsflow.sources import schemas


def build_day_predicates(day: date, connections: int) -> list[str]:
    """Build SQL predicates that split a day into equal, non-overlapping ``created_at`` ranges."""
    if connections < 1:
        raise ValueError("at least one connection is needed")
    bounds = [
        to_utc(day) + timedelta(days=1) * i / connections
        for i in range(connections + 1)
    ]
    literals = [f"TIMESTAMP '{bound:%Y-%m-%d %H:%M:%S.%f}'" for bound in bounds]
    return [
        f"created_at >= {start} AND created_at < {end}"
        for start, end in pairwise(literals)
    ]


def read_claims_of_day(
    spark: SparkSession,
    url: str,
    day: date,
    table: str = "claims",
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one day's claims over JDBC using a bounded number of parallel connections.

    Each connection queries a time range, so it can use an index on ``created_at``. The
    database session and the executors must use UTC.
    """
    claims = spark.read.jdbc(
        url,
        table,
        predicates=build_day_predicates(day, connections),
        properties={"fetchsize": "10000", **(properties or {})},
    )
    return claims.to(StructType.fromDDL(schemas.RAW_CLAIMS))
