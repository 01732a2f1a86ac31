"""Helpers for reading input tables and overwriting output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.sources import schemas
from opsflow.sources.scratch import resolve_output_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables, returning them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def replace_table(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire Parquet table ``<output_dir>/<name>`` with ``df`` and read it back."""
    spark = df.sparkSession
    path = f"{resolve_output_dir(spark, output_dir)}/{name}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=list(partition_by)
    )
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def filter_objects_by_kind(objects: DataFrame, *kinds: str) -> DataFrame:
    """Return cluster objects of the given kinds, including deleted objects."""
    return objects.where(F.col("kind").isin(*kinds))


def filter_live_objects_by_kind(objects: DataFrame, *kinds: str) -> DataFrame:
    """Return cluster objects of the given kinds, excluding deleted objects."""
    return filter_objects_by_kind(objects, *kinds).where(F.col("deleted_at").isNull())


def get_channel_messages(messages: DataFrame, channel: str) -> DataFrame:
    """Return the inbound messages for a channel, deduplicating redeliveries."""
    return messages.where(F.col("channel") == channel).drop("channel").distinct()
