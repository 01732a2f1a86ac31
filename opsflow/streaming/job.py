"""Base classes and helpers for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from opsflow.functions.times import to_interval_string
from opsflow.sources import schemas

BATCH_INTERVAL = timedelta(seconds=30)

# Limits the work lost if the job stops while processing a backlog.
FILES_PER_BATCH = 100_000


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of ``table_name``."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(schemas.SCHEMAS_BY_TABLE[table_name]).parquet(folder)


class StreamingJob(ABC):
    """Base class for stream consumers. ``root`` must be on storage shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink, without a trigger or checkpoint location."""

    def start(self, stream: DataFrame, follow: bool = True) -> StreamingQuery:
        """Start or resume in the background. Without ``follow``, stop after the available data."""
        trigger = (
            {"processingTime": to_interval_string(BATCH_INTERVAL)}
            if follow
            else {"availableNow": True}
        )
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def run(self, stream: DataFrame, follow: bool = False) -> None:
        """Start or resume the query and block until it terminates."""
        self.start(stream, follow).awaitTermination()


class MergingJob(StreamingJob):
    """Base class for jobs that merge each micro-batch into tables.

    State lives in those tables rather than in Spark's state store, so no watermark is needed to
    bound it and late rows are never dropped. On restart, Spark replays the unfinished batch under
    the same commit name, and the tables skip writes that are already committed.
    """

    @abstractmethod
    def merge(self, batch: DataFrame, commit_name: str) -> None:
        """Merge one micro-batch, committing every write under ``commit_name``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda batch, batch_id: self.merge(batch, f"batch-{batch_id}")
        )
