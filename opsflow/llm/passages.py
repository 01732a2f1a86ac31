"""Removes exact and near-duplicate passages of earlier documents using seed-chain-align.

Seeds are word k-mers, short and dense enough that at least one survives the edits allowed in a
passage. Each is joined to its first occurrence in the corpus, so a passage in a million documents
yields a million matches rather than all pairs. That occurrence may be only a fragment, so every
n-gram of the minimum passage length is looked up too.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice
from struct import iter_unpack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from opsflow.llm.alignment import (
    Match,
    align_chain,
    find_collinear_chains,
    extend_to_length,
)
from opsflow.llm.arrays import Ragged, concat_ranges, run_start_mask
from opsflow.llm.repeats import LOW_FOOTPRINT_CONF, find_repeated_runs
from opsflow.llm.tables import get_texts_by_id, exclude_documents
from opsflow.llm.words import WORD_PATTERN, Words, iter_text_chunks
from opsflow.operators.joins import salted_join
from opsflow.session import overridden
from opsflow.sources.scratch import materialize

# Alignment compares words by 16 bits of their hash, which keeps the shuffled sources small.
_WORD_CODE_DTYPE = np.dtype("<u2")
_MATCH_STRUCT_FORMAT = f"<{len(Match._fields)}i"
_BATCH_ROWS = 4096
_CHAINS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "score": pa.float64(),
        "exact": pa.bool_(),
        "source_start": pa.int32(),
        "source_end": pa.int32(),
        "matches": pa.binary(),
    }
)
_SEEDED_CHAINS_SCHEMA = pa.schema(
    [*_CHAINS_SCHEMA, ("lacking", pa.int32()), ("nearby", pa.list_(pa.int64()))]
)
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "words": pa.int32(),
        "identity": pa.float64(),
        "source_id": pa.int64(),
        "source_word": pa.int32(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_passages": pa.int32(),
        "removed_words": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


class _ChainWithExcerpt(NamedTuple):
    """A chain, with the ``excerpt`` of its source that begins at ``source_start``."""

    source_id: int
    score: float
    exact: bool
    source_start: int
    matches: bytes
    excerpt: bytes


@dataclass(frozen=True)
class PassageSearchConfig:
    """Configuration for :func:`remove_repeated_passages`.

    A passage has at least ``min_words`` words, and at most ``1 - min_identity`` edits per word.
    Any ``seed_words + window - 1`` consecutive words contain a seed. Unless set, both are derived
    so that every passage shares a seed with its source wherever its edits fall: by default four
    words at every offset. Alignment extends ``margin`` words beyond a chain's outermost seeds.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int | None = None
    window: int | None = None
    gap_cost: float = 0.04
    max_drop: float = 20
    margin: int = 100

    def __post_init__(self):
        if not 0 < self.min_identity < 1:
            raise ValueError("min_identity must be between 0 and 1")
        guaranteed_run = max(
            (n for n in range(1, self.min_words + 1) if self.shared(n) > 0), default=1
        )
        if self.seed_words is None:
            object.__setattr__(self, "seed_words", min(guaranteed_run, 8))
        if self.window is None:
            object.__setattr__(
                self, "window", max(guaranteed_run - self.seed_words + 1, 1)
            )
        if not self.seed_words + self.window - 1 <= self.min_words <= self.margin:
            raise ValueError(
                "a passage must be sure to hold a seed, and fit within the margin"
            )

    @cached_property
    def edit_cost(self) -> float:
        """The number of passage words required per allowed edit."""
        return round(1 / (1 - self.min_identity), 9)

    @cached_property
    def anchor_words(self) -> int:
        """The exact match length (1, 2 or 4) that ends every seed and score-improving extension."""
        return max(n for n in (1, 2, 4) if n <= min(self.seed_words, self.edit_cost))

    @cached_property
    def shared_pairs(self) -> int:
        """The minimum number of shared bigrams; see :meth:`shared`."""
        return self.shared(2)

    def shared(self, n: int) -> int:
        """Return the minimum number of ``n``-grams that a passage shares with its source.

        An edit breaks at most ``n`` of them. Only lengths below twice ``min_words`` are considered,
        since any longer passage contains one of such a length.
        """
        lengths = range(self.min_words, 2 * self.min_words)
        return min(
            length - n + 1 - n * int(length / self.edit_cost) for length in lengths
        )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, ignoring case.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_passages``,
    ``removed_words`` and the ``passages``, which may overlap. Each passage has its character range
    ``[start, end)`` in the original text, ``words``, ``identity``, and the ``source_id`` and
    0-based ``source_word`` that it duplicates. Text repeated only within one document is kept.

    Null, empty and short texts are returned unchanged. Rows with a null id are dropped, ids are
    deduplicated, other columns are ignored, and empty input gives an empty result.
    """
    texts = get_texts_by_id(docs)
    seed_runs = find_repeated_runs(texts, search.seed_words, search.window)
    exact_runs = find_repeated_runs(texts, search.min_words)

    def map_batches(df: DataFrame, func: Callable, schema: pa.Schema) -> DataFrame:
        return df.mapInArrow(partial(func, search=search), from_arrow_schema(schema))

    # Materialize every Python stage inside this block, so that it runs with small batches.
    with overridden(docs.sparkSession, LOW_FOOTPRINT_CONF):
        chains = _filter_by_seed_count(
            materialize(map_batches(seed_runs, _build_chains, _SEEDED_CHAINS_SCHEMA)),
            seed_runs,
        )
        chains = chains.select(*_CHAINS_SCHEMA.names).unionByName(
            map_batches(exact_runs, _build_exact_chains, _CHAINS_SCHEMA)
        )
        chains_by_doc = _with_excerpts(materialize(chains), texts)
        cleaned_docs = materialize(
            map_batches(
                texts.join(chains_by_doc, "doc_id"),
                _align_and_remove_passages,
                _RESULT_SCHEMA,
            )
        )
    defaults = {
        "n_passages": F.lit(0),
        "removed_words": F.lit(0),
        "passages": F.array(),
    }
    return cleaned_docs.unionByName(
        exclude_documents(texts, cleaned_docs).withColumns(defaults)
    )


def _with_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach source excerpts and collect the ``chains`` for each ``doc_id``.

    Sort-merge joins are hinted because the data is far larger than Spark would estimate.
    """
    sources = texts.mapInArrow(_encode_texts, "source_id long, codes binary")
    start, end = (
        F.col(c) * _WORD_CODE_DTYPE.itemsize for c in ("source_start", "source_end")
    )
    return (
        salted_join(chains, sources.hint("merge"), ["source_id"], "doc_id")
        .withColumn("excerpt", F.col("codes").substr(start + 1, end - start))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*_ChainWithExcerpt._fields)).alias("chains"))
        .hint("merge")
    )


def _build_chains(
    batches: Iterable[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Chain each document's seed runs by source.

    ``lacking`` is how many seeds a chain is short of the minimum that a passage must share. Its
    source may contain them without being their first occurrence, so ``nearby`` lists the earlier
    source of each surrounding seed.
    """
    min_seeds = max(search.shared(search.seed_words), 1) if search.window == 1 else 1
    radius = 2 * search.min_words
    for batch in filter(len, batches):
        row_idx, source_ids, runs = _unpack_runs(batch)
        order = np.lexsort((source_ids, row_idx))
        is_pair_start = run_start_mask(row_idx[order]) | run_start_mask(
            source_ids[order]
        )
        pair_ids = np.cumsum(is_pair_start) - 1
        chain_pairs, scores, chains = _chains_by_pair(
            pair_ids, runs[order], search.gap_cost
        )
        pair_run_idx = order[is_pair_start][chain_pairs]
        doc_ids = batch["doc_id"].to_numpy()[row_idx[pair_run_idx]]
        chain_batch = _to_chain_batch(
            doc_ids, source_ids[pair_run_idx], scores, chains, search, exact=False
        )

        start = chains.values[chains.offsets[:-1], 0]
        end = chains.values[chains.offsets[1:] - 1, 1]
        bounds = np.stack([start - radius, end + radius])
        seed_counts = runs[:, 1] - runs[:, 0] - search.seed_words + 1
        # Pack the row or pair index into each position's high bits, so one search covers the batch.
        matched_seeds = _count_seeds_in_ranges(
            (pair_ids << 32) + runs[order, 0],
            seed_counts[order],
            (chain_pairs << 32) + bounds,
        )
        positions = (row_idx << 32) + runs[:, 0]
        bounds = (row_idx[pair_run_idx] << 32) + bounds
        for offset in range(0, len(chain_batch), _BATCH_ROWS):
            chunk = slice(offset, offset + _BATCH_ROWS)
            missing_seeds = np.maximum(min_seeds - matched_seeds[chunk], 0)
            chain_idx, run_idx, overlaps = _find_range_overlaps(
                positions, positions + seed_counts, *bounds[:, chunk]
            )
            repeats = np.minimum(overlaps, missing_seeds[chain_idx]) * (
                source_ids[run_idx] < source_ids[pair_run_idx[chunk]][chain_idx]
            )
            sizes = np.bincount(chain_idx, repeats, len(missing_seeds)).astype(np.int64)
            nearby_sources = Ragged.of_sizes(
                np.repeat(source_ids[run_idx], repeats), sizes
            ).to_arrow()
            columns = [*chain_batch[chunk].columns, missing_seeds, nearby_sources]
            yield pa.record_batch(columns, schema=_SEEDED_CHAINS_SCHEMA).filter(
                sizes >= missing_seeds
            )


def _unpack_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch row index, source id and :class:`Match` fields of every run."""
    runs = Ragged.from_arrow(batch["runs"])
    source_ids, start, end, source_start = runs.values.reshape(-1, 4).T
    fields = [
        start,
        end,
        source_start,
        source_start + end - start,
        np.zeros_like(start),
    ]
    return (
        np.repeat(np.arange(len(batch)), runs.sizes // 4),
        source_ids,
        np.stack(fields, axis=1),
    )


def _chains_by_pair(
    pair_ids: np.ndarray, runs: np.ndarray, gap_cost: float
) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Chain the runs of each document-source pair; return each chain's pair id, score and matches.

    Overlapping runs on the same diagonal are merged into one match. In a large corpus most matches
    are spurious and too far apart to be chained, so they become singleton chains without a search.
    """
    start, end, source_start = runs.T[:3]
    is_match_start = (
        run_start_mask(pair_ids)
        | run_start_mask(source_start - start)
        | (start > np.roll(end, 1))
    )
    pair_ids = pair_ids[is_match_start]
    matches = runs[is_match_start]
    matches[:, 1::2] = runs[np.roll(is_match_start, -1), 1::2]

    start, end, source_start, source_end = matches.T[:4]
    pair_starts = np.flatnonzero(run_start_mask(pair_ids))
    matched_words = np.add.reduceat(end - start, pair_starts)[pair_ids]
    is_near_previous = ~run_start_mask(pair_ids) & (
        gap_cost * (start - np.roll(end, 1)) <= matched_words
    )
    source_advances = np.maximum.reduceat(
        source_start, pair_starts
    ) >= np.minimum.reduceat(source_end, pair_starts)
    needs_search = (
        np.logical_or.reduceat(is_near_previous, pair_starts) & source_advances
    )

    is_singleton = ~needs_search[pair_ids]
    matches_by_pair = Ragged(matches, np.append(pair_starts, len(pair_ids)))
    chain_pairs = pair_ids[is_singleton].tolist()
    scores = (end - start)[is_singleton].tolist()
    sizes = [1] * len(chain_pairs)
    chain_matches = [matches[is_singleton]]
    for pair_id in np.flatnonzero(needs_search).tolist():
        chains = find_collinear_chains(
            list(map(Match._make, matches_by_pair.row(pair_id).tolist())), gap_cost
        )
        chain_pairs += [pair_id] * len(chains)
        scores += [score for score, _ in chains]
        sizes += [len(chain) for _, chain in chains]
        chain_matches.append(
            np.array([match for _, chain in chains for match in chain])
        )
    return (
        np.array(chain_pairs),
        np.array(scores),
        Ragged.of_sizes(np.concatenate(chain_matches), sizes),
    )


def _count_seeds_in_ranges(
    run_starts: np.ndarray, seed_counts: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Count the seeds between each pair of ``bounds``, given each run's start and seed count."""
    run_idx = np.maximum(np.searchsorted(run_starts, bounds) - 1, 0)
    seeds_before = (np.cumsum(seed_counts) - seed_counts)[run_idx] + np.clip(
        bounds - run_starts[run_idx], 0, seed_counts[run_idx]
    )
    return seeds_before[1] - seeds_before[0]


def _find_range_overlaps(
    starts: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect query ranges ``[low, high)`` with sorted, disjoint ranges.

    Returns the query index, range index and length of each overlap.
    """
    first = np.searchsorted(ends, low, side="right")
    counts = np.searchsorted(starts, high) - first
    query_idx = np.repeat(np.arange(len(low)), counts)
    range_idx = concat_ranges(first, counts)
    return (
        query_idx,
        range_idx,
        np.minimum(ends[range_idx], high[query_idx])
        - np.maximum(starts[range_idx], low[query_idx]),
    )


def _filter_by_seed_count(chains: DataFrame, seed_runs: DataFrame) -> DataFrame:
    """Drop spurious matches: chains whose source cannot contain their missing seeds.

    A source that contains a seed of an earlier document must itself have a run from that document.
    """
    upstream_ids = F.array_distinct(F.filter("runs", lambda _, i: i % 4 == 0))
    sources = seed_runs.select(
        F.col("doc_id").alias("source_id"), upstream_ids.alias("drawn_on")
    )
    possible_seeds = F.size(
        F.filter("nearby", lambda source_id: F.array_contains("drawn_on", source_id))
    )
    incomplete_chains = salted_join(
        chains.where("lacking > 0"), sources, ["source_id"], "doc_id"
    )
    viable_chains = incomplete_chains.where(possible_seeds >= F.col("lacking")).drop(
        "drawn_on"
    )
    return chains.where("lacking = 0").unionByName(viable_chains)


def _build_exact_chains(
    batches: Iterable[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Emit each exact run as its own chain, since it is a passage regardless of its context."""
    for batch in batches:
        row_idx, source_ids, runs = _unpack_runs(batch)
        doc_ids = batch["doc_id"].to_numpy()[row_idx]
        chains = Ragged(runs, np.arange(len(runs) + 1))
        yield _to_chain_batch(
            doc_ids, source_ids, runs[:, 1] - runs[:, 0], chains, search, exact=True
        )


def _to_chain_batch(
    doc_ids: np.ndarray,
    source_ids: np.ndarray,
    scores: np.ndarray,
    chains: Ragged,
    search: PassageSearchConfig,
    exact: bool,
) -> pa.RecordBatch:
    columns = {
        "doc_id": doc_ids,
        "source_id": source_ids,
        "score": scores.astype(np.float64),
        "exact": np.full(len(scores), exact),
        "source_start": np.maximum(
            chains.values[chains.offsets[:-1], 2] - search.margin, 0
        ),
        "source_end": chains.values[chains.offsets[1:] - 1, 3] + search.margin,
        "matches": Ragged(chains.values.astype("<i4"), chains.offsets).to_binary(),
    }
    return pa.record_batch(columns, schema=_CHAINS_SCHEMA)


def _to_word_codes(texts: pa.Array) -> Ragged:
    word_hashes = Words(texts).hashes()
    return Ragged(word_hashes.values.astype(_WORD_CODE_DTYPE), word_hashes.offsets)


def _encode_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        codes = _to_word_codes(chunk["text"])
        packed = pa.array(
            [codes.row(row).tobytes() for row in range(len(chunk))], pa.binary()
        )
        yield pa.record_batch({"source_id": chunk["doc_id"], "codes": packed})


def _align_and_remove_passages(
    batches: Iterable[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        codes, rows = _to_word_codes(chunk["text"]), []
        fields = chunk["chains"].flatten().flatten()
        chains = map(
            _ChainWithExcerpt,
            *(f.to_numpy(zero_copy_only=False).tolist() for f in fields),
        )
        for row, num_chains in enumerate(chunk["chains"].value_lengths().to_pylist()):
            if alignments := _find_passages(
                codes.row(row), islice(chains, num_chains), search
            ):
                doc_id, text = (chunk[name][row].as_py() for name in ("doc_id", "text"))
                rows.append({"doc_id": doc_id, **_remove_passages(text, alignments)})
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def _find_passages(
    codes: np.ndarray, chains: Iterable[_ChainWithExcerpt], search: PassageSearchConfig
) -> list[tuple]:
    """Return (alignment, source id) pairs, trying chains best first and skipping covered spans."""
    alignments, covered = [], bytearray(len(codes))

    def has_uncovered_words(start: int, end: int) -> bool:
        return covered.find(0, max(start, 0), end) >= 0

    for chain in sorted(chains, key=lambda c: (-c.score, c.source_id, c.matches)):
        matches = list(iter_unpack(_MATCH_STRUCT_FORMAT, chain.matches))
        start, end = matches[0][0], matches[-1][1]
        padding = 1 if chain.exact else search.min_words
        if not has_uncovered_words(start - padding, end + padding):
            continue
        offset = max(start - search.margin, 0)
        text = codes[offset : end + search.margin]
        source = np.frombuffer(chain.excerpt, _WORD_CODE_DTYPE)
        if len(anchors := _find_shared_ngrams(text, source, search.anchor_words)):
            start = min(start, offset + int(anchors[0]))
            end = max(end, offset + int(anchors[-1]) + search.anchor_words)
        if (
            not has_uncovered_words(start, end)
            or len(_find_shared_ngrams(text, source, 2)) < search.shared_pairs
        ):
            continue
        text = text.tolist()
        source = source.tolist()
        span = slice(start - offset, end - offset)
        local_matches = [
            _shift_match(match, -offset, -chain.source_start) for match in matches
        ]
        for aligned in align_chain(
            text, source, local_matches, search.edit_cost, search.max_drop, span
        ):
            if not has_uncovered_words(offset + aligned.start, offset + aligned.end):
                continue
            if aligned.end - aligned.start < search.min_words:
                aligned = extend_to_length(
                    text, source, aligned, search.edit_cost, search.min_words
                )
            if (num_words := aligned.end - aligned.start) >= search.min_words:
                passage = _shift_match(aligned, offset, chain.source_start)
                covered[passage.start : passage.end] = b"\1" * num_words
                alignments.append((passage, chain.source_id))
    return sorted(alignments)


def _shift_match(match: tuple, offset: int, source_offset: int) -> Match:
    start, end, source_start, source_end, edits = match
    return Match(
        start + offset,
        end + offset,
        source_start + source_offset,
        source_end + source_offset,
        edits,
    )


def _find_shared_ngrams(text: np.ndarray, source: np.ndarray, n: int) -> np.ndarray:
    """Return the offsets in ``text`` of ``n``-grams also in ``source``, compared as integers."""
    if min(len(text), len(source)) < n:
        return np.empty(0, np.int64)
    dtype = f"<u{n * _WORD_CODE_DTYPE.itemsize}"
    text_ngrams = np.ndarray(
        len(text) - n + 1, dtype, text, strides=text.strides
    ).copy()
    source_ngrams = np.sort(
        np.ndarray(len(source) - n + 1, dtype, source, strides=source.strides)
    )
    return (
        source_ngrams.take(source_ngrams.searchsorted(text_ngrams), mode="clip")
        == text_ngrams
    ).nonzero()[0]


def _remove_passages(text: str, alignments: list[tuple]) -> dict:
    # Word i is parts[2i + 1]; the even indices hold the surrounding whitespace.
    parts = re.split(f"({WORD_PATTERN})", text)
    ends = np.fromiter(map(len, parts), np.int64, len(parts)).cumsum()
    passages = []
    output_parts = [parts[0]]
    cursor = 0
    removed_words = 0
    for match, source_id in alignments:
        num_words = match.end - match.start
        passages.append(
            {
                "start": ends[2 * match.start],
                "end": ends[2 * match.end - 1],
                "words": num_words,
                "identity": (num_words - match.edits) / num_words,
                "source_id": source_id,
                "source_word": match.source_start,
            }
        )
        output_parts += parts[2 * cursor + 1 : 2 * match.start + 1]
        removed_words += max(match.end - max(match.start, cursor), 0)
        cursor = max(cursor, match.end)
    cleaned_text = "".join(output_parts + parts[2 * cursor + 1 :])
    return {
        "text": cleaned_text,
        "n_passages": len(alignments),
        "removed_words": removed_words,
        "passages": passages,
    }
