"""A partitioned table with one row per key, built on :mod:`opsflow.sources.commits`."""

import json
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsflow.functions.logic import is_true
from opsflow.functions.times import period_index
from opsflow.operators.joins import join_on, union_all
from opsflow.operators.ranking import greatest_per_key
from opsflow.operators.tasks import MAX_BROADCAST_ROWS, spread, estimate_task_count
from opsflow.session import NO_COALESCE_SETTINGS, overridden
from opsflow.sources import files
from opsflow.sources.commits import CommitLog, cast_to_schema

DAY = timedelta(days=1)


def partition_by_day(ts: Column | str) -> Column:
    """Return an expression that partitions by UTC day."""
    return F.coalesce(period_index(ts, DAY), F.lit(0))


def partition_by_id_range(
    column: str, range_size: int = 1 << 20, num_partitions: int = 4096
) -> Column:
    """Return an expression that partitions by ID range, so new IDs touch few partitions."""
    return F.pmod(
        F.coalesce(F.floor(F.col(column) / range_size), F.lit(0)), num_partitions
    )


def partition_by_hash(column: str, num_partitions: int) -> Column:
    """Return an expression that partitions by hash, distributing unordered keys evenly."""
    return F.pmod(F.xxhash64(column), num_partitions)


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the affected partitions.

    ``partition`` is an integer expression derived from the key and must never change for a table.
    An upsert writes only its own rows, adding one delta ("piece") to each affected partition, and
    reads return the latest version of each key. A partition that reaches ``max_pieces`` deltas is
    compacted by the next upsert. Each commit's note stores the manifest of active deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Column,
        max_pieces: int = 32,
    ):
        self.log = CommitLog(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.partition = partition
        self.max_pieces = max_pieces
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _commit bigint, _deleted boolean"
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of all or selected partitions. Key filters are pushed down."""
        return self._current(self._pieces(), partitions)

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``rows``. Evaluates ``rows`` twice."""
        manifest = self._pieces()
        partitions = (
            rows.select(self.partition).distinct().collect() if manifest else []
        )
        return self._current(
            manifest, [part_id for (part_id,) in partitions], rows.select(*self.key)
        )

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Add a ``stored`` struct column holding the existing row with the same key, or null."""
        stored = self.lookup(rows).select(
            *self.key, F.struct(*self.schema.names).alias("stored")
        )
        return join_on(rows, stored, self.key, "left")

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose key is not in the table."""
        return join_on(rows, self.lookup(rows).select(*self.key), self.key, "anti")

    def outranking(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return each key's greatest row by ``order_by``, if new or greater than the ``stored`` row.

        Evaluates ``rows`` twice. The input is merged with the deltas of the affected partitions in
        a single shuffle. For small inputs, a broadcast semi join first filters the deltas by key.
        """
        manifest = self._pieces()
        partition_counts = (
            dict(rows.groupBy(self.partition).count().collect()) if manifest else {}
        )
        existing = self._scan(
            {
                part_id: manifest[part_id]
                for part_id in partition_counts
                if part_id in manifest
            }
        )
        if 0 < sum(partition_counts.values()) <= MAX_BROADCAST_ROWS:
            existing = join_on(
                existing, F.broadcast(rows.select(*self.key)), self.key, "semi"
            )

        def pack_struct(
            df: DataFrame, sort_cols: Sequence[str], name: str
        ) -> DataFrame:
            other_cols = [
                column for column in df.columns if column not in (*self.key, *sort_cols)
            ]
            return df.select(*self.key, F.struct(*sort_cols, *other_cols).alias(name))

        def unpack_struct(name: str, columns: Sequence[str]) -> list[Column]:
            return [
                (F.col(c) if c in self.key else F.col(name)[c]).alias(c)
                for c in columns
            ]

        key_exists = is_true(~F.col("_held._deleted"))
        is_greater = F.struct(*unpack_struct("_offered", order_by)) > F.struct(
            *unpack_struct("_held", order_by)
        )
        stored = F.when(
            key_exists, F.struct(*unpack_struct("_held", self.schema.names))
        )
        return (
            union_all(
                [
                    pack_struct(rows, order_by, "_offered"),
                    pack_struct(existing, ["_commit"], "_held"),
                ]
            )
            .groupBy(*self.key)
            .agg(F.max("_offered").alias("_offered"), F.max("_held").alias("_held"))
            .where(F.col("_offered").isNotNull() & (~key_exists | is_greater))
            .select(*unpack_struct("_offered", rows.columns), stored.alias("stored"))
        )

    def upsert(
        self, rows: DataFrame, commit_name: str, delete_if: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Idempotent per ``commit_name``.

        Rows matching ``delete_if`` delete their key instead.
        """
        if self.log.find(commit_name):
            return
        manifest = self._pieces()
        latest_commit = self.log.latest()
        changes = rows.select(
            *cast_to_schema(self.schema),
            F.lit(latest_commit.number + 1 if latest_commit else 0)
            .cast("bigint")
            .alias("_commit"),
            (F.lit(False) if delete_if is None else delete_if).alias("_deleted"),
        )
        if parts_to_compact := [
            part_id for part_id in manifest if len(manifest[part_id]) >= self.max_pieces
        ]:
            combined = changes.union(
                self._scan(
                    {part_id: manifest.pop(part_id) for part_id in parts_to_compact}
                )
            )
            is_purgeable = F.col("_deleted") & self.partition.isin(parts_to_compact)
            changes = greatest_per_key(combined, self.key, ["_commit"]).where(
                ~is_purgeable
            )
        changes = changes.withColumn("part", self.partition).hint("rebalance", "part")
        with overridden(changes.sparkSession, NO_COALESCE_SETTINGS):
            folder = self.log.write(changes, ["part"])
        for child in files.child_names(self.log.spark, folder):
            if child.startswith("part="):
                manifest.setdefault(int(child[5:]), []).append(
                    folder.rpartition("/")[2]
                )
        self.log.commit(commit_name, folder, json.dumps(manifest))

    def upserted(self, commit_name: str) -> DataFrame:
        """Return the input rows of the upsert committed as ``commit_name``."""
        commit = self.log.find(commit_name)
        rows = self.log.scan([commit.folder], self._stored_schema)
        return rows.where(F.col("_commit") == commit.number).select(*self.schema.names)

    def _pieces(self) -> dict[int, list[str]]:
        raw_manifest = json.loads(self.log.note(self.log.latest()) or "{}")
        return {int(part_id): deltas for part_id, deltas in raw_manifest.items()}

    def _scan(self, manifest: dict[int, list[str]]) -> DataFrame:
        folders = [
            f"{self.log.path}/data/{delta}/part={part_id}"
            for part_id in manifest
            for delta in manifest[part_id]
        ]
        return self.log.scan(folders, self._stored_schema)

    def _current(
        self,
        manifest: dict,
        partitions: Iterable[int] | None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        if partitions is not None:
            manifest = {
                part_id: manifest[part_id]
                for part_id in partitions
                if part_id in manifest
            }
        rows = self._scan(manifest)
        if keys is not None:
            rows = join_on(rows, keys, self.key, "semi")
        if any(len(deltas) > 1 for deltas in manifest.values()):
            num_tasks = estimate_task_count(rows) if keys is None else None
            rows = greatest_per_key(
                spread(rows, num_tasks, *self.key), self.key, ["_commit"]
            )
        return rows.where(~F.col("_deleted")).select(*self.schema.names)
