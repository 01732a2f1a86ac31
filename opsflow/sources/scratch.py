"""Shared scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from opsflow.sources import files


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="opsflow-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/opsflow-output-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/opsflow-scratch-{uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    Unlike a checkpoint, a Parquet table gives downstream queries column pruning, partition
    pruning and accurate size statistics for choosing a join strategy.
    """
    return _materialize_to_parquet(
        df, create_scratch_dir(df.sparkSession), partition_by
    )


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so streams don't accumulate directories."""
    scratch_dir = create_scratch_dir(df.sparkSession)
    try:
        yield _materialize_to_parquet(df, scratch_dir)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _materialize_to_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(f"{folder}/rows", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
