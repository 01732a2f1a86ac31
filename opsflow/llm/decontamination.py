"""Detect benchmark items in training text: retrieve with BM25, then verify by n-gram overlap.

Questions and answers are indexed in segments. Each document is split into overlapping passages of
twice the segment length, so any quoted segment is fully contained in one passage, and each passage
is used as a query. Long exact n-gram matches are looked up directly, regardless of their BM25
score. The corpus is never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from opsflow.llm.arrays import HashLookup, Ragged
from opsflow.llm.bm25 import BlockMaxIndex, with_impacts
from opsflow.llm.tables import get_texts_by_id
from opsflow.llm.words import (
    WORD_PATTERN,
    Words,
    ngrams,
    rolling_hashes,
    iter_text_chunks,
)
from opsflow.sources import files
from opsflow.sources.scratch import materialize, create_scratch_dir

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "leaked": pa.string(),
    }
)
_ITEMS_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "item_id": pa.int64(),
        "question": pa.string(),
        "answer": pa.string(),
    }
)
_POSTINGS_SCHEMA = pa.schema(
    {
        "item": pa.int64(),
        "entry": pa.int64(),
        "term": pa.int64(),
        "impact": pa.float64(),
    }
)
# Number of text chunks to scan against a shard before loading the next shard.
_CHUNKS_PER_LOAD = 32


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for :func:`find_leaks`.

    Terms are n-grams of ``term_words`` words; bigrams prune far better than unigrams. A passage
    retrieves a segment if it scores at least ``min_score`` times the segment's BM25 self-score. A
    question or answer has leaked if at least a ``min_overlap`` fraction of its words is covered by
    n-grams of ``overlap_words`` words that also occur around the passage. Very short texts match by
    chance, so a question or answer only counts on its own if it has at least ``min_question_words``
    or ``min_answer_words`` words, respectively. An item with an answer has also leaked if the
    document shares ``run_words`` consecutive words with its concatenated question and answer.

    The index is stored in the shared directory, in shards of at most ``shard_bytes``. Each task
    loads one shard at a time with PyArrow, which must be able to access that directory.
    """

    term_words: int = 2
    piece_terms: int = 32
    min_score: float = 0.35
    overlap_words: int = 4
    min_overlap: float = 0.6
    min_question_words: int = 5
    min_answer_words: int = 13
    shard_bytes: int = 64 << 20
    run_words: int = 13


def to_completion_tasks(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question and an answer (the last quarter of its words)."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)
    question_length = F.ceil(F.size(words) * 0.75).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and leaked item (``item_id``, ``question``, ``answer``).

    The columns are ``doc_id``, ``item_id``, the best retrieval ``score``, ``question_overlap``,
    ``answer_overlap`` and ``leaked``: question, answer, question_and_answer, or excerpt if the only
    evidence is an exact n-gram match. The score is 0 if no segment was retrieved. Matching ignores
    case and punctuation.

    Null texts are treated as empty and match nothing; an item without an answer is matched on its
    question. Documents with a null id are dropped, and document ids and items are deduplicated. An
    item's id may be null. Extra columns are ignored, and empty input returns an empty result.
    """
    return _find_leaks(get_texts_by_id(docs), items, search)


def build_contamination_report(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Aggregate :func:`find_leaks` by ``doc_id`` into ``contaminated``, ``n_items`` and ``leaks``."""
    texts = get_texts_by_id(docs)
    sorted_leaks = F.sort_array(
        F.collect_list(F.struct(*_LEAKS_SCHEMA.names[1:]))
    ).alias("leaks")
    leaks_by_doc = _find_leaks(texts, items, search).groupBy("doc_id").agg(sorted_leaks)
    leaks = F.coalesce("leaks", F.array())
    return texts.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        (F.size(leaks) > 0).alias("contaminated"),
        F.size(leaks).alias("n_items"),
        leaks.alias("leaks"),
    )


def _find_leaks(
    texts: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    text_cols = [F.concat_ws("", name).alias(name) for name in ("question", "answer")]
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    items = materialize(
        items.withColumn("item", F.xxhash64("item_id", "question", "answer"))
    )
    segments = items.mapInArrow(
        partial(_pieces, search=search), "item long, terms array<long>"
    )
    term_frequencies = materialize(
        segments.distinct()
        .select(
            "item",
            F.xxhash64("item", "terms").alias("entry"),
            F.size("terms").alias("length"),
            F.explode("terms").alias("term"),
        )
        .groupBy("item", "entry", "length", "term")
        .agg(F.count("*").alias("frequency"))
    )
    postings = materialize(
        with_impacts(term_frequencies).select("item", "entry", "term", "impact")
    )
    shards = _compute_shard_count(items, postings, search.shard_bytes)
    folder = _write_shards(shards, items, postings)
    scan = partial(_scan, folder=folder, shards=shards, search=search)
    return texts.mapInArrow(scan, from_arrow_schema(_LEAKS_SCHEMA))


def _write_shards(shards: int, items: DataFrame, postings: DataFrame) -> str:
    """Write both tables, partitioned by shard, to a new shared directory; return its PyArrow URI."""
    folder = create_scratch_dir(items.sparkSession)
    for name, df in {"items": items, "postings": postings}.items():
        df = df.withColumn("shard", F.pmod("item", F.lit(shards))).repartition("shard")
        df.write.parquet(f"{folder}/{name}", partitionBy="shard")
    fs, hadoop_path = files.resolve_hadoop_path(items.sparkSession, folder)
    return re.sub(
        "^s3[an]:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def _compute_shard_count(
    items: DataFrame, postings: DataFrame, shard_bytes: int
) -> int:
    """Find a shard count that keeps each multi-item shard's estimated size within the limit."""
    text_bytes = F.octet_length("question") + F.octet_length("answer") + 32
    sizes = items.select("item", text_bytes.alias("bytes"), F.lit(1).alias("items"))
    sizes = sizes.union(postings.select("item", F.lit(32), F.lit(0)))
    shards = 1
    while True:
        shard_stats = sizes.groupBy(F.pmod("item", F.lit(shards))).agg(
            F.sum("bytes"), F.sum("items")
        )
        largest_size = max(
            (size for _, size, count in shard_stats.collect() if count > 1), default=0
        )
        if largest_size <= shard_bytes:
            return shards
        shards = math.ceil(shards * largest_size / shard_bytes)


def _hash_words(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    return Words(texts, skip_punctuation=True).hashes()


def _pieces(
    batches: Iterable[pa.RecordBatch], search: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Split the terms of each sufficiently long question and answer into evenly sized segments."""
    min_words_by_field = {
        "question": search.min_question_words,
        "answer": search.min_answer_words,
    }
    for batch in batches:
        for field, min_words in min_words_by_field.items():
            words = _hash_words(batch[field])
            terms = ngrams(words, search.term_words)
            rows = np.flatnonzero((words.sizes >= min_words) & (terms.sizes > 0))
            segment_counts = -(-terms.sizes[rows] // search.piece_terms)
            segments = [
                segment
                for row, count in zip(rows, segment_counts, strict=True)
                for segment in np.array_split(terms.row(row), count)
            ]
            item_keys = batch["item"].take(np.repeat(rows, segment_counts))
            yield pa.record_batch(
                {"item": item_keys, "terms": pa.array(segments, pa.list_(pa.int64()))}
            )


class _NgramIndex:
    """Inverted n-gram index over the concatenated question and answer of items with an answer."""

    def __init__(self, items: pa.Table, n: int):
        item_texts = pc.binary_join_element_wise(
            items["question"], items["answer"], " "
        )
        grams = ngrams(_hash_words(item_texts), n)
        grams = grams.where(
            np.repeat(_hash_words(items["answer"]).sizes > 0, grams.sizes)
        ).as_sets()
        unique_grams, counts = np.unique(grams.values, return_counts=True)
        self._n = n
        self._lookup = HashLookup(unique_grams)
        self._holders = Ragged.of_sizes(
            grams.owners()[np.argsort(grams.values)], counts
        )

    def search(self, words: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield the document index, word offset and item row index of every matching n-gram."""
        grams = ngrams(words, self._n)
        gram_ids = self._lookup.positions(grams.values)
        matched = np.flatnonzero(gram_ids >= 0)
        doc_indices = np.searchsorted(grams.offsets, matched, side="right") - 1
        hits = np.stack(
            [doc_indices, matched - grams.offsets[doc_indices], gram_ids[matched]],
            axis=1,
        )
        for doc, start, gram_id in hits.tolist():
            for row in self._holders.row(gram_id).tolist():
                yield doc, start, row


class _Shard:
    """One shard's benchmark items with their BM25 and n-gram indexes."""

    def __init__(self, folder: str, shard_id: int, search: LeakSearchConfig):
        self.number = shard_id
        self.items = _read(f"{folder}/items/shard={shard_id}", _ITEMS_SCHEMA)
        postings = _read(f"{folder}/postings/shard={shard_id}", _POSTINGS_SCHEMA)
        self.index, self.runs = BlockMaxIndex(postings), _NgramIndex(
            self.items, search.run_words
        )
        row_by_item = {
            item: row for row, item in enumerate(self.items["item"].to_pylist())
        }
        entries = (
            postings.group_by(["entry", "item"], use_threads=False)
            .aggregate([])
            .to_pylist()
        )
        self.row_of_entry = {
            pair["entry"]: row_by_item[pair["item"]] for pair in entries
        }


def _read(uri: str, schema: pa.Schema) -> pa.Table:
    """Read one shard of a table. Spark writes no partition directory for an empty shard."""
    fs, path = FileSystem.from_uri(uri)
    table_info, shard_info = fs.get_file_info([path.rpartition("/")[0], path])
    if table_info.type == FileType.NotFound:
        raise FileNotFoundError(f"this executor cannot reach {uri}")
    if shard_info.type == FileType.NotFound:
        return schema.empty_table()
    return pq.read_table(
        path, filesystem=fs, schema=schema, partitioning=None, use_threads=False
    )


def _scan(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    shards: int,
    search: LeakSearchConfig,
) -> Iterator[pa.RecordBatch]:
    shard = None
    chunks = (
        (chunk["doc_id"].to_pylist(), _hash_words(chunk["text"]))
        for chunk in iter_text_chunks(batches)
    )
    for buffered_chunks in batched(chunks, _CHUNKS_PER_LOAD if shards > 1 else 1):
        for shard_id in range(shards):
            if shard is None or shard.number != shard_id:
                del shard
                shard = _Shard(folder, shard_id, search)
            yield from _scan_shard(buffered_chunks, shard, search)


def _scan_shard(
    chunks: Iterable[tuple[list[int], Ragged]], shard: _Shard, search: LeakSearchConfig
) -> Iterator[pa.RecordBatch]:
    items = shard.items

    @lru_cache(maxsize=4096)
    def hash_item_words(row: int) -> Ragged:
        return _hash_words(pa.array([items["question"][row], items["answer"][row]]))

    for doc_ids, words in chunks:
        candidates, leaks = defaultdict(list), []
        for doc, start, entry, score in zip(
            *_retrieve(words, shard.index, search), strict=True
        ):
            candidates[doc, shard.row_of_entry[entry]].append((start, score))
        exact_matches = set()
        for doc, start, row in shard.runs.search(words):
            candidates[doc, row].append((start, 0.0))
            exact_matches.add((doc, row))
        for (doc, row), hits in candidates.items():
            item, (starts, scores) = hash_item_words(row), zip(*hits, strict=True)
            margin = len(item.values) + 2 * search.piece_terms
            context = words.row(doc)[
                max(min(starts) - margin, 0) : max(starts) + margin
            ]
            if leak := _verify_leak(item, context, (doc, row) in exact_matches, search):
                ids = {"doc_id": doc_ids[doc], "item_id": items["item_id"][row]}
                leaks.append({**ids, "score": round(max(scores), 9), **leak})
        if leaks:
            yield pa.RecordBatch.from_pylist(leaks, _LEAKS_SCHEMA)


def _retrieve(
    words: Ragged, index: BlockMaxIndex, search: LeakSearchConfig
) -> list[list]:
    """Query each passage; return lists of document indices, word offsets, entries and scores."""
    terms = ngrams(words, search.term_words)
    term_ids = index.lookup.positions(terms.values)
    matched = np.flatnonzero(term_ids >= 0)
    doc_indices = terms.owners()[matched]
    # Passage i of a document spans its segments i and i + 1.
    passage_offsets = np.append(0, np.cumsum(-(-terms.sizes // search.piece_terms)))
    segment_indices = (matched - terms.offsets[doc_indices]) // search.piece_terms
    passage_ids = passage_offsets[doc_indices] + segment_indices
    term_ids = term_ids[matched]
    passage_ids, entries, scores = index.search(
        np.append(passage_ids, passage_ids[segment_indices > 0] - 1),
        np.append(term_ids, term_ids[segment_indices > 0]),
        search.min_score,
    )
    doc_indices = np.searchsorted(passage_offsets, passage_ids, side="right") - 1
    starts = (passage_ids - passage_offsets[doc_indices]) * search.piece_terms
    return [column.tolist() for column in (doc_indices, starts, entries, scores)]


def _verify_leak(
    item: Ragged, context: np.ndarray, has_exact_match: bool, search: LeakSearchConfig
) -> dict | None:
    question, answer = item.row(0), item.row(1)
    overlaps = [
        _ngram_overlap(words, context, search.overlap_words)
        for words in (question, answer)
    ]
    question_matches, answer_matches = (
        overlap >= search.min_overlap for overlap in overlaps
    )
    if question_matches and answer_matches:
        leak_type = "question_and_answer"
    elif question_matches and len(question) >= search.min_question_words:
        leak_type = "question"
    elif answer_matches and len(answer) >= search.min_answer_words:
        leak_type = "answer"
    elif has_exact_match:
        leak_type = "excerpt"
    else:
        return None
    return {
        "question_overlap": overlaps[0],
        "answer_overlap": overlaps[1],
        "leaked": leak_type,
    }


def _ngram_overlap(words: np.ndarray, context: np.ndarray, n: int) -> float:
    """Return the fraction of ``words`` covered by an ``n``-gram that also occurs in ``context``."""
    if not (n := min(n, len(words))):
        return 0.0
    context_grams = set(rolling_hashes(context, n).tolist())
    is_match = [gram in context_grams for gram in rolling_hashes(words, n).tolist()]
    return float(np.mean(np.convolve(is_match, np.ones(n)) > 0))
