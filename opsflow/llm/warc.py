"""Parallel reader and writer for web archives (WARC 1.1) with one gzip member per record.

Tasks open the files through PyArrow, so the folder must be on a file system that it supports and
all executors share, such as HDFS, an object store or a shared mount.
"""

import gzip
import string
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import batched, chain
from urllib.parse import quote, unquote, urlsplit
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from opsflow.clock import DEFAULT_AS_OF, to_utc
from opsflow.llm.tables import deduplicate_by_id
from opsflow.llm.warc_members import Archive, Record
from opsflow.operators.joins import salted_join
from opsflow.sources import files
from opsflow.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ROWS_PER_BATCH = 128
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "damaged": pa.bool_(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime = DEFAULT_AS_OF,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files to a new or empty ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the others become revisit records that refer to it. Each task
    writes one hidden temporary file and renames it on completion, so task retries are idempotent.
    Returns each file's ``name`` and its number of ``records``.

    Null html becomes an empty payload, a null or empty url becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input produces an empty folder.
    """
    spark = pages.sparkSession
    if files.child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    fs, output_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(output_path)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    pages = deduplicate_by_id(pages, "page_id", "payload", "url")
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    candidates = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = (
        candidates.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    revisits = materialize(
        salted_join(candidates.drop("url"), originals, ["digest"], "page_id")
        .where(F.col("page_id") != F.col("original.page_id"))
        .select("page_id", "original")
    )
    write_partition = partial(
        _write_file,
        folder=fs.makeQualified(output_path).toUri().toString(),
        date=to_utc(fetched_at).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    records = pages.join(revisits, "page_id", "left")
    return materialize(records.mapInArrow(write_partition, "name string, records long"))


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 32 << 20,
    skip_damage: bool = False,
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at ``path``, regardless of file size.

    Files are divided into splits of ``split_bytes``, and each split yields the records that start
    in it. The columns are ``path``, ``offset``, the WARC ``headers`` with lowercased names,
    ``http_head``, ``payload`` and ``damaged``. A corrupt byte range fails the job, or with
    ``skip_damage`` becomes one ``damaged`` row without content.
    """
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    splits = listing.where(F.col("length") > 0).select(
        F.col("_metadata.file_path").alias("path"), F.explode(starts).alias("start")
    )
    read_partition = partial(
        _read_splits, split_bytes=split_bytes, skip_damage=skip_damage
    )
    total_bytes = listing.agg(F.sum("length")).first()[0] or 0
    tasks = max(
        total_bytes // max(split_bytes, 1 << 20), spark.sparkContext.defaultParallelism
    )
    return splits.repartition(tasks).mapInArrow(
        read_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Index each page's payload size and digest, resolving revisits to their original response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type``,
    ``refers_to`` (the response's page id), ``url``, ``path`` and ``offset``. Values that cannot be
    resolved, such as the payload of a response missing from the archives, are null.
    """
    headers = F.col("headers")
    index = materialize(
        records.where(headers["warc-type"].isin("response", "revisit")).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "holder"
            ),
            headers["warc-target-uri"].alias("url"),
            "path",
            "offset",
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        index.where(~is_revisit)
        .groupBy("holder")
        .agg(F.min(F.struct("page_id", *payload_cols)).alias("response"))
    )
    return salted_join(
        index.drop(*payload_cols), responses, ["holder"], "offset", "left"
    ).select(
        "page_id",
        *[f"response.{name}" for name in payload_cols],
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
        "url",
        "path",
        "offset",
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return LocalFileSystem(), unquote(parts.path)
    return FileSystem.from_uri(
        parts._replace(scheme=parts.scheme.replace("s3a", "s3")).geturl()
    )


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, root = _resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    record_count = 0
    temp_path = f"{root}/_{uuid4().hex}.unfinished"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for page in chain([first_page], pages):
            file.write(
                gzip.compress(_serialize_record(page, date), compresslevel=6, mtime=0)
            )
            record_count += 1
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"name": [filename], "records": [record_count]})


def _serialize_record(page: Mapping, date: str) -> bytes:
    def build_record_id(row: Mapping) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{row["page_id"]} {page["digest"]} {date}').urn}>"
        )

    def encode_uri(row: Mapping) -> str:
        return quote(row["url"] or "about:blank", safe=string.punctuation)

    original = page["original"]
    payload = page["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, headers: Mapping) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _read_splits(
    batches: Iterable[pa.RecordBatch], split_bytes: int, skip_damage: bool
) -> Iterator[pa.RecordBatch]:
    def build_row(path: str, offset: int, record: Record | None) -> dict:
        row = {"path": path, "offset": offset, "damaged": record is None}
        if record is None:
            if not skip_damage:
                raise ValueError(f"{path} has no valid record at byte {offset}")
            return row
        row |= {"headers": record.headers, "payload": record.block}
        if record.headers.get("content-type", "").startswith("application/http"):
            http_head, _, payload = record.block.partition(b"\r\n\r\n")
            row |= {"http_head": http_head.decode("latin-1"), "payload": payload}
        return row

    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = _resolve_filesystem(split["path"])
        with fs.open_input_file(path) as file:
            records = Archive(file).records_of_range(
                split["start"], split["start"] + split_bytes
            )
            for chunk in batched(records, _ROWS_PER_BATCH):
                rows = [build_row(split["path"], *entry) for entry in chunk]
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
