"""Ingestion of container log files into a labelled log table.

Files are stored at ``<folder>/<namespace>_<pod>/<container>/<file>``. Names are percent-encoded as
needed, and a single ``%`` denotes an empty name. Each line is an ISO 8601 timestamp, a space and
the message. Files are read only once, so they should be complete on arrival, like rotated logs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.labels import last_value
from opsflow.operators.joins import salted_join
from opsflow.sources.commits import AppendTable
from opsflow.sources.tables import filter_objects_by_kind, read_table
from opsflow.streaming.job import FILES_PER_BATCH, MergingJob

EMPTY_NAME = "%"
POD_LABELS = ("app", "team")
LABELLED_LOGS_SCHEMA = """
    ts timestamp, namespace string, pod string, container string, app string, team string,
    line string
"""


def tail_files(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream log lines from the files under ``folder`` as ``value`` and ``file_path`` columns."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.text(folder).select("value", "_metadata.file_path")


def _percent_decode(name: Column) -> Column:
    """Percent-decode ``name``. Unlike form decoding, this does not convert ``+`` to a space."""
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name == EMPTY_NAME, "").otherwise(F.coalesce(decoded, name))


def label_lines(lines: DataFrame, cluster_objects: DataFrame) -> DataFrame:
    """Parse lines into timestamp and message, then add file path metadata and pod labels.

    A line without a leading timestamp is kept unchanged, with a null ``ts``.
    """
    # Spark reports paths as URIs, so the names on disk are percent-encoded a second time.
    folder_columns = {
        name: _percent_decode(F.split_part("file_path", F.lit("/"), F.lit(index)))
        for name, index in {"pod_folder": -3, "container_folder": -2}.items()
    }
    raw_ts = F.substring_index("value", " ", 1)
    message = F.substr("value", F.length(raw_ts) + 2)
    ts = F.when(raw_ts.contains("T"), raw_ts.try_cast("timestamp"))
    parsed = lines.withColumns({**folder_columns, "ts": ts}).select(
        "ts",
        _percent_decode(F.split_part("pod_folder", F.lit("_"), F.lit(1))).alias(
            "namespace"
        ),
        _percent_decode(F.split_part("pod_folder", F.lit("_"), F.lit(2))).alias("pod"),
        _percent_decode(F.col("container_folder")).alias("container"),
        F.when(F.col("ts").isNull(), F.col("value")).otherwise(message).alias("line"),
    )
    pods = filter_objects_by_kind(cluster_objects, "Pod").select(
        "namespace",
        F.col("name").alias("pod"),
        *[last_value("labels", key).alias(key) for key in POD_LABELS],
    )
    # Salt by input partition too, to avoid skew when many lines share a timestamp.
    salt_key = F.struct("ts", F.spark_partition_id())
    labelled = salted_join(
        parsed, pods, ["namespace", "pod"], spread_by=salt_key, how="left"
    )
    return labelled.select("ts", "namespace", "pod", "container", *POD_LABELS, "line")


class LogIngest(MergingJob):
    """Appends each line from :func:`tail_files` to the ``logs`` table exactly once.

    The cluster inventory in ``data_dir`` is reloaded for every batch to pick up new pods' labels.
    """

    def __init__(self, spark: SparkSession, root: str, data_dir: str):
        super().__init__(spark, root)
        self.data_dir = data_dir
        self.logs = AppendTable(spark, f"{root}/logs", LABELLED_LOGS_SCHEMA)

    def merge(self, batch: DataFrame, commit_name: str) -> None:
        cluster_objects = read_table(self.spark, self.data_dir, "cluster_objects")
        self.logs.append(label_lines(batch, cluster_objects), commit_name)
