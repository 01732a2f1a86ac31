"""Parquet tables with atomic, idempotent writes, so job restarts never lose or duplicate rows.

Each write goes to a new directory under ``data/`` and becomes visible only once an empty marker
file under ``commits/`` references it. Each write has a name, such as a run or batch ID, and is
skipped if that name is already committed. Files are never modified in place, so a failure at any
point leaves the last committed version readable. A table supports only one writer at a time.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, takewhile
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsflow.session import TIMESTAMP_PUSHDOWN_SETTINGS, overridden
from opsflow.sources import files

MARKERS_PER_PAGE = 100


@dataclass(frozen=True)
class Commit:
    """A single committed write."""

    number: int
    name: str
    folder: str

    @property
    def marker(self) -> str:
        return f"{self.number:010d}+{self.folder.rpartition('/')[2]}+{quote(self.name, safe='')}"


class CommitLog:
    """An ordered log of the committed writes under ``path``.

    Marker files are stored in numbered pages, and all but the latest are also indexed under
    ``names/``. A writer therefore lists at most one page, regardless of the length of the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            commit
            for page in range(self._pages())
            for commit in self._list(f"commits/{page}")
        ]

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the log is empty."""
        pages = reversed(range(self._pages()))
        return next(
            (c for page in pages for c in reversed(self._list(f"commits/{page}"))), None
        )

    def find(self, name: str) -> Commit | None:
        """Return the commit with the given name, or ``None`` if it does not exist."""
        candidates = [*self._list(self._filed_under(name)), self.latest()]
        return next(
            (commit for commit in candidates if commit and commit.name == name), None
        )

    def note(self, commit: Commit | None) -> str:
        """Read a commit's metadata note, or return an empty string if ``commit`` is ``None``."""
        return files.read_text(self.spark, f"{commit.folder}/_note") if commit else ""

    def new_folder(self) -> str:
        """Return a unique data directory path. Readers ignore it until it is committed."""
        return f"{self.path}/data/{uuid4().hex}"

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``rows`` to a new, uncommitted directory and return its path."""
        folder = self.new_folder()
        with overridden(rows.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
            rows.write.parquet(folder, partitionBy=list(partition_by))
        return folder

    def commit(self, name: str, folder: str, note: str | None = None) -> Commit:
        """Commit a directory from :meth:`new_folder`, making it visible to readers."""
        if note is not None:
            files.write_text(self.spark, f"{folder}/_note", note)
        if previous := self.latest():
            self._mark(self._filed_under(previous.name), previous)
        commit = Commit(previous.number + 1 if previous else 0, name, folder)
        self._mark(f"commits/{commit.number // MARKERS_PER_PAGE}", commit)
        return commit

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Recursively read the Parquet files under ``folders``."""
        if not folders:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        # Cap file listing parallelism; by default Spark launches one task per small directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with overridden(self.spark, settings):
            return self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )

    def _pages(self) -> int:
        def is_missing(page: int) -> bool:
            return not files.exists(self.spark, f"{self.path}/commits/{page}")

        upper_bound = next(
            2**power - 1 for power in count() if is_missing(2**power - 1)
        )
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_missing
        )

    def _filed_under(self, name: str) -> str:
        return f"names/name={quote(name, safe='')}"

    def _mark(self, subdir: str, commit: Commit) -> None:
        files.write_text(self.spark, f"{self.path}/{subdir}/{commit.marker}")

    def _list(self, subdir: str) -> list[Commit]:
        markers = [
            m.split("+") for m in files.child_names(self.spark, f"{self.path}/{subdir}")
        ]
        return [
            Commit(int(number), unquote(name), f"{self.path}/data/{folder}")
            for number, folder, name in markers
        ]


def cast_to_schema(schema: StructType) -> list[Column]:
    """Return expressions that cast each column in ``schema`` to its declared type."""
    return [F.col(field.name).cast(field.dataType) for field in schema]


class AppendTable:
    """An append-only table. Reading it before the first append returns an empty DataFrame."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.log = CommitLog(spark, path)
        self.schema = StructType.fromDDL(schema)

    def read(self, before: str | None = None) -> DataFrame:
        """Read all committed rows, or only those preceding the commit named by ``before``."""
        commits = takewhile(lambda commit: commit.name != before, self.log.commits())
        return self.log.scan([commit.folder for commit in commits], self.schema)

    def append(
        self, rows: DataFrame, name: str, note: Callable[[DataFrame], str] | None = None
    ) -> DataFrame:
        """Append ``rows`` unless ``name`` is already committed, and return that commit's rows.

        ``note`` is an optional callback that builds the commit's metadata from the written rows.
        """
        if commit := self.log.find(name):
            return self.log.scan([commit.folder], self.schema)
        folder = self.log.write(rows.select(*cast_to_schema(self.schema)))
        written_rows = self.log.scan([folder], self.schema)
        self.log.commit(name, folder, note(written_rows) if note else None)
        return written_rows

    def append_missing(self, rows: DataFrame, key: str) -> DataFrame:
        """Append only the rows whose ``key`` is not already in the table."""
        return self.append(rows.join(self.read(), key, "left_anti"), uuid4().hex)

    def latest_note(self) -> str:
        """Return the latest commit's metadata note, or an empty string if there are no commits.

        Assumes that every append to the table includes a note.
        """
        return self.log.note(self.log.latest())
