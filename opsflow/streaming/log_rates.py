"""Sliding-window error rates per pod, computed from a log stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from opsflow.plans.logs import rates
from opsflow.session import overridden
from opsflow.sources.keyed import KeyedTable, partition_by_day
from opsflow.sources.scratch import materialized
from opsflow.streaming.job import MergingJob, StreamingJob

_ERROR_COUNTS_SCHEMA = (
    "namespace string, pod string, tick timestamp, error_lines bigint"
)


class ErrorRateStream(MergingJob):
    """Updates windowed error counts on every batch, including open windows and late lines."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        key_columns = ["tick", "namespace", "pod"]
        self._counts = KeyedTable(
            spark,
            f"{root}/counts",
            _ERROR_COUNTS_SCHEMA,
            key_columns,
            partition_by_day("tick"),
        )

    def merge(self, batch: DataFrame, commit_name: str) -> None:
        total = F.col("error_lines") + F.coalesce("stored.error_lines", F.lit(0))
        with materialized(rates.count_error_lines(batch)) as counts:
            merged = self._counts.with_stored(counts).withColumn("error_lines", total)
            self._counts.upsert(merged, commit_name)

    def read(self) -> DataFrame:
        """Return the current error line count and rate per pod and tick."""
        return rates.with_rate(self._counts.read())


class ClosedErrorWindowStream(StreamingJob):
    """Appends each window once, ``lateness`` after it ends, for append-only consumers.

    After each batch, windows that ended before the watermark (the latest error timestamp minus
    ``lateness``) are closed. A late line is only counted in windows that are still open.
    """

    def __init__(self, spark: SparkSession, root: str, lateness: timedelta):
        super().__init__(spark, root)
        self.lateness = lateness

    def start(self, stream: DataFrame, follow: bool = True) -> StreamingQuery:
        # To support chained stateful operators, Spark filters late rows by the previous batch's
        # watermark by default. With a backlog, that would count lines in closed windows.
        watermark_settings = {
            "spark.sql.streaming.statefulOperator.allowMultiple": "false"
        }
        with overridden(stream.sparkSession, watermark_settings):
            return super().start(stream, follow)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        counts = rates.count_error_lines(stream, lateness=self.lateness)
        return counts.writeStream.format("parquet").option(
            "path", f"{self.root}/counts"
        )

    def read(self) -> DataFrame:
        """Return the error line count and rate per pod and closed window."""
        return rates.with_rate(
            self.spark.read.schema(_ERROR_COUNTS_SCHEMA).parquet(f"{self.root}/counts")
        )
