"""Match the word n-grams at every offset in a corpus to their first occurrences.

There is one n-gram per word, so one row per n-gram would be too expensive. They are instead packed
into parcels and shuffled twice: n-grams are bucketed by hash, then matches are bucketed by document.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from opsflow.llm.arrays import Ragged, concat_ranges, run_start_mask, splitmix64_hash
from opsflow.llm.parcels import PARCEL_SCHEMA, pack_parcels, unpack_parcels
from opsflow.llm.words import Words, ngrams, iter_text_chunks
from opsflow.session import overridden
from opsflow.sources.scratch import materialize

#: For stages with large rows: use small Arrow batches and clean up shuffle files after materializing.
LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# Approximate bytes of text whose n-grams a task holds in memory at a time.
_BLOCK_BYTES = 3 << 20
_BUCKETS_PER_TASK = 6


def find_repeated_runs(texts_df: DataFrame, n: int, window: int = 1) -> DataFrame:
    """Return, per ``doc_id``, the ``runs`` of at least ``n`` words seen in an earlier document.

    Each run is flattened into four consecutive values: ``source_id``, its word range
    ``[start, end)``, and its start offset in the source. Runs are sorted by start. One n-gram out of
    every ``window`` is looked up.
    """
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = text_bytes // _BLOCK_BYTES + 1
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(buckets // _BUCKETS_PER_TASK, min(buckets, 4 * parallelism))
    parcels_df = texts_df
    for stage in (
        partial(_partition_ngrams, n=n, window=window),
        _match_first_occurrences,
    ):
        parcels_df = (
            parcels_df.mapInArrow(
                partial(stage, buckets=buckets), from_arrow_schema(PARCEL_SCHEMA)
            )
            .repartition(num_partitions, F.col("address") % buckets)
            .sortWithinPartitions(F.col("address") % buckets, "address")
        )
    runs_df = parcels_df.mapInArrow(
        partial(_merge_overlapping_matches, n=n), "doc_id long, runs array<long>"
    )
    with overridden(texts_df.sparkSession, LOW_FOOTPRINT_CONF):
        return materialize(runs_df)


def find_minimizers(kmers: Ragged, window: int) -> np.ndarray:
    """Return the indices of each text's minimizers: the smallest k-mer per sliding ``window``."""
    minima = (kmers.values >> 32 << 32) | np.arange(len(kmers.values))
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    selected = minima[
        concat_ranges(kmers.offsets[:-1], np.maximum(kmers.sizes - window + 1, 0))
    ]
    selected = selected[run_start_mask(selected)] & 0xFFFFFFFF
    # Deduplicate, or in highly repetitive text every window would select a copy of the same k-mer.
    text_idx = np.searchsorted(kmers.offsets, selected, side="right") - 1
    segment_idx = (selected - kmers.offsets[text_idx]) // window
    return selected[
        run_start_mask(kmers.values[selected])
        | run_start_mask(segment_idx)
        | run_start_mask(text_idx)
    ]


def _partition_ngrams(
    batches: Iterable[pa.RecordBatch], n: int, window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket n-grams by hash; duplicates within a block get a higher address in the same bucket."""
    for block in map(
        pa.Table.from_batches, _group_into_blocks(iter_text_chunks(batches))
    ):
        chunks = iter_text_chunks(block.sort_by("doc_id").to_batches())
        rows = np.hstack([_ngrams_with_positions(chunk, n, window) for chunk in chunks])
        is_duplicate = ~run_start_mask(np.maximum.accumulate(pd.factorize(rows[0])[0]))
        yield pack_parcels(
            rows[1:], rows[0] % buckets + is_duplicate * buckets, hashes=rows[0]
        )


def _ngrams_with_positions(chunk: pa.RecordBatch, n: int, window: int) -> np.ndarray:
    """Return the n-gram hashes stacked with their document ids and word offsets."""
    ngram_hashes = ngrams(Words(chunk["text"]).hashes(), n)
    doc_id = np.repeat(chunk["doc_id"].to_numpy(), ngram_hashes.sizes)
    rows = np.stack(
        [
            ngram_hashes.values,
            doc_id,
            concat_ranges(np.zeros_like(ngram_hashes.sizes), ngram_hashes.sizes),
        ]
    )
    return rows[:, find_minimizers(ngram_hashes, window)] if window > 1 else rows


def _match_first_occurrences(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Match n-grams to their first occurrence in an earlier document.

    Only each block's first occurrences are held in memory. The rest are streamed, which limits
    memory use for very common n-grams.
    """
    for address, parcels in unpack_parcels(batches):
        if address < buckets:
            ngram_hashes, doc_id, offset = np.hstack(list(parcels))
            codes, unique_hashes = pd.factorize(pd.Index(ngram_hashes))
            source_id, source_offset = np.full(
                (2, len(unique_hashes)), np.iinfo(np.int64).max
            )
            np.minimum.at(source_id, codes, doc_id)
            in_source = doc_id == source_id[codes]
            np.minimum.at(source_offset, codes[in_source], offset[in_source])
            occurrences = [(codes, doc_id, offset)]
        else:
            blocks = map(np.hstack, _group_into_blocks(parcels))
            occurrences = (
                (unique_hashes.get_indexer(rows[0]), *rows[1:]) for rows in blocks
            )
        for codes, doc_id, offset in occurrences:
            match_idx = np.flatnonzero(source_id[codes] < doc_id)
            match_codes = codes[match_idx]
            rows = np.stack(
                [
                    doc_id[match_idx],
                    offset[match_idx],
                    source_id[match_codes],
                    source_offset[match_codes],
                ]
            )
            rows[3] -= rows[1]
            yield pack_parcels(rows, splitmix64_hash(rows[0]) % buckets)


def _group_into_blocks(chunks: Iterable) -> Iterator[list]:
    """Group arrays or record batches into lists of about ``_BLOCK_BYTES`` bytes."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (buffered_bytes := buffered_bytes + chunk.nbytes) >= _BLOCK_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _merge_overlapping_matches(
    batches: Iterable[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Merge overlapping or adjacent matches with the same source and offset delta into runs."""
    for _, parcels in unpack_parcels(batches):
        rows = np.hstack(list(parcels))
        order = np.argsort(pd.factorize(rows[0])[0] << 32 | rows[1])
        doc_id, offset, source_id, offset_delta = rows.take(order, axis=1)
        key_changed = (
            run_start_mask(doc_id)
            | run_start_mask(source_id)
            | run_start_mask(offset_delta)
        )
        first = np.flatnonzero(key_changed | (np.diff(offset, prepend=0) > n))
        last = np.append(first[1:], len(offset)) - 1
        runs = np.stack(
            [
                source_id[first],
                offset[first],
                offset[last] + n,
                offset[first] + offset_delta[first],
            ],
            1,
        )
        doc_starts = np.flatnonzero(run_start_mask(doc_id[first]))
        runs_by_doc = Ragged(runs.ravel(), 4 * np.append(doc_starts, len(runs)))
        yield pa.record_batch(
            {"doc_id": doc_id[first[doc_starts]], "runs": runs_by_doc.to_arrow()}
        )
