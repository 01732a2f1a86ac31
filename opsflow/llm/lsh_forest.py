"""Jaccard self-join of word shingles using a MinHash LSH forest (Bawa et al., 2005).

Every distinct shingle set has a label of MinHash digits in each tree. Sorting the labels lays out
the trees as prefix tries, in which a node is a run of adjacent rows. Prefixes are shortened until
the target recall is reached, and sets that then share a node are compared exactly.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.arrays import Ragged, run_start_mask, splitmix64_hash
from opsflow.llm.components import EDGE_COUNT_SCHEMA, EdgeCounter, assign_clusters
from opsflow.llm.tables import get_texts_by_id
from opsflow.llm.words import shingle_sets, iter_text_chunks
from opsflow.operators.joins import salted_join
from opsflow.sources.scratch import materialize

_SKETCH_SCHEMA = (
    "id long, size long, digest_a long, digest_b long, labels binary, probe_depth long"
)
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class LshForestConfig:
    """Configuration for :func:`cluster_by_jaccard`.

    ``target_recall`` applies to pairs exactly at ``threshold``; more similar pairs are missed far
    less often. Thresholds well below 0.8 need more ``trees``. A task compares two blocks, each
    limited to about ``block_documents`` documents or ``block_shingles`` shingles, whichever is
    reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32
    max_depth: int = 12
    block_documents: int = 1000
    block_shingles: int = 1_000_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.trees <= 256):
            raise ValueError("the threshold must be in (0, 1], with 1 to 256 trees")
        if self.expected_recall(1) < self.target_recall:
            raise ValueError(
                "too few trees to reach the target recall at this threshold"
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees


def cluster_by_jaccard(
    docs: DataFrame, join: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their lower-cased word shingles.

    Returns one row per document with ``doc_id``, ``class_id`` (the minimum id in its connected
    component), ``n_links`` (the number of other documents at or above the threshold) and ``kept``
    (whether it is the cluster representative). Shingles are compared as 64-bit hashes.

    A text shorter than a shingle counts as one shingle. Null and blank texts never match. Rows
    with a null id are dropped, ids are deduplicated, other columns are ignored, and empty input
    gives an empty result.
    """
    texts = get_texts_by_id(docs)
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, join=join), _SKETCH_SCHEMA)
    )
    distinct_sets = materialize(
        sketches.where(F.col("size") > 0)
        .groupBy(*_DIGEST_COLUMNS, "size", "probe_depth", "labels")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
    )
    depth = select_prefix_depth(
        dict(distinct_sets.groupBy("probe_depth").count().collect()), join
    )
    block_assignments = _assign_blocks(
        _find_shared_nodes(distinct_sets, depth, join), distinct_sets, join
    )
    edge_counts = (
        block_assignments.join(
            texts.withColumnRenamed("doc_id", "original"), "original"
        )
        .select(
            "original", "copies", "text", "block", F.explode("meets").alias("other")
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda rows: _verify_candidate_pairs(rows, join), EDGE_COUNT_SCHEMA
        )
    )
    representatives = distinct_sets.select(*_DIGEST_COLUMNS, "original", "copies")
    members = salted_join(
        sketches.select("id", *_DIGEST_COLUMNS),
        representatives,
        _DIGEST_COLUMNS,
        "id",
        "left",
    )
    return assign_clusters(members.drop(*_DIGEST_COLUMNS), edge_counts).select(
        F.col("id").alias("doc_id"),
        "class_id",
        "n_links",
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def select_prefix_depth(
    probes_by_depth: Mapping[int, int], join: LshForestConfig
) -> int:
    """Return the greatest prefix depth at which measured and expected recall reach the target.

    Recall is measured on the corpus itself. Each set has a probe, a subset that just meets the
    similarity threshold. ``probes_by_depth`` is a histogram of the longest prefix that each set
    shares with its probe.
    """
    total_probes = sum(probes_by_depth.values())
    matched_probes = 0
    for depth in range(join.max_depth, 1, -1):
        matched_probes += probes_by_depth.get(depth, 0)
        measured_recall = matched_probes / total_probes if total_probes else 1
        if min(measured_recall, join.expected_recall(depth)) >= join.target_recall:
            return depth
    return 1


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], join: LshForestConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle set digest, MinHash labels and probe collision depth."""
    multipliers = (
        splitmix64_hash(np.arange(join.trees * join.max_depth)).astype(np.uint32) | 1
    )
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], join.shingle_words)
        # Append a sentinel so that the offsets of trailing empty sets stay in bounds.
        shingles = np.append(sets.values, 0)
        starts = sets.offsets[:-1]
        ends = sets.offsets[1:]
        probe_ends = starts + np.ceil(join.threshold * sets.sizes - 1e-9).astype(
            np.int64
        )
        bounds = np.append(np.column_stack([starts, probe_ends]), ends[-1])
        keys = shingles.astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(keys * multiplier, bounds)[:-1]
                for multiplier in multipliers
            ],
            1,
        )
        probe_mins = minhashes[0::2]
        rest_mins = minhashes[1::2]
        signatures = np.where(
            (probe_ends < ends)[:, None], np.minimum(probe_mins, rest_mins), probe_mins
        )

        shape = (len(chunk), join.trees, join.max_depth)
        digits = (signatures * multipliers[0] >> 24).astype(np.uint8).reshape(shape)
        labels = np.insert(digits, 0, np.arange(join.trees), axis=2)
        prefix_matches = np.logical_and.accumulate(
            (signatures == probe_mins).reshape(shape), axis=2
        )
        prefix_sums = [
            np.append(0, np.cumsum(hashes))
            for hashes in (sets.values, splitmix64_hash(sets.values))
        ]
        yield pa.record_batch(
            {
                "id": chunk["doc_id"],
                "size": sets.sizes,
                "digest_a": np.diff(prefix_sums[0][sets.offsets]),
                "digest_b": np.diff(prefix_sums[1][sets.offsets]),
                "labels": pa.array([row.tobytes() for row in labels], pa.binary()),
                "probe_depth": prefix_matches.sum(axis=2).max(axis=1),
            }
        )


def _find_shared_nodes(
    distinct_sets: DataFrame, depth: int, join: LshForestConfig
) -> DataFrame:
    """Pair each ``original`` with the trie ``node``s at ``depth`` that other sets may share.

    The forest is range-partitioned with the id as the last sort key, so a skewed node is spread
    across tasks.
    """
    width = 1 + join.max_depth
    labels = F.array(
        *[F.substring("labels", 1 + i * width, width) for i in range(join.trees)]
    )
    forest = distinct_sets.select(F.explode(labels).alias("label"), "original")

    def drop_singleton_nodes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for leaves in batches:
            digits = leaves["label"].cast(pa.binary(width)).buffers()[1]
            digits = np.frombuffer(digits, np.uint8, len(leaves) * width).reshape(
                -1, width
            )
            nodes = np.zeros(len(leaves), dtype=np.int64)
            for level in range(1 + depth):
                nodes = splitmix64_hash(nodes + digits[:, level])
            # Always keep the first and last leaf, since their neighbours are in other batches.
            same_node = np.concatenate([[True], nodes[1:] == nodes[:-1], [True]])
            node_batch = pa.record_batch(
                {"node": nodes, "original": leaves["original"]}
            )
            yield node_batch.filter(same_node[:-1] | same_node[1:])

    sorted_forest = forest.orderBy("label", "original")
    return materialize(
        sorted_forest.mapInArrow(drop_singleton_nodes, "node long, original long")
    )


def _assign_blocks(
    leaves: DataFrame, distinct_sets: DataFrame, join: LshForestConfig
) -> DataFrame:
    """Assign each candidate set a ``block``, and list the blocks to compare it with in ``meets``.

    Sets are grouped by the minimum id across their nodes, so a cluster mostly shares one block and
    its texts are shuffled once instead of once per tree or pair. Oversized groups are split evenly.
    """
    nodes = leaves.groupBy("node").agg(
        F.min("original").alias("first"), F.count("*").alias("n")
    )
    candidates = materialize(
        salted_join(leaves, nodes.where(F.col("n") > 1), ["node"], "original")
        .groupBy("original")
        .agg(F.min("first").alias("leader"), F.collect_list("node").alias("nodes"))
        .join(distinct_sets.select("original", "copies", "size"), "original")
    )
    load_factor = F.greatest(
        F.count("*") / join.block_documents, F.sum("size") / join.block_shingles
    )
    oversized_groups = (
        candidates.groupBy("leader")
        .agg(F.ceil(load_factor).alias("ways"))
        .where(F.col("ways") > 1)
    )
    block_id = F.xxhash64(
        "leader", F.pmod(F.xxhash64("original"), F.coalesce("ways", F.lit(1)))
    )
    memberships = materialize(
        salted_join(
            candidates, oversized_groups, ["leader"], "original", "left"
        ).select(
            "original",
            "copies",
            block_id.alias("block"),
            F.explode("nodes").alias("node"),
        )
    )
    blocks_by_node = memberships.groupBy("node").agg(
        F.collect_set("block").alias("blocks")
    )
    return (
        salted_join(memberships, blocks_by_node, ["node"], "original")
        .groupBy("original", "copies", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("meets"))
    )


def _verify_candidate_pairs(rows: pa.Table, join: LshForestConfig) -> pa.Table:
    """Count the edges within one block, or between two, using exact Jaccard similarity."""
    block_ids = rows["block"].to_numpy()
    left = np.flatnonzero(block_ids == rows["low"][0].as_py())
    right = np.flatnonzero(block_ids == rows["high"][0].as_py())
    sets = shingle_sets(rows["text"], join.shingle_words)
    intersections = _intersection_sizes(sets, left, right)
    similarity = intersections / (
        sets.sizes[left, None] + sets.sizes[right] - intersections
    )
    is_edge = similarity >= join.threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_edge, 1) if np.array_equal(left, right) else is_edge
    )
    edge_counter = EdgeCounter(rows)
    edge_counter.add(left[left_idx], right[right_idx])
    return edge_counter.table()


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product, in column chunks."""
    order = np.argsort(sets.values)
    is_first = run_start_mask(sets.values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = sets.owners()[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    width = columns[-1] + 1 if len(columns) else 0
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, width, _MATRIX_COLUMNS):
        low, high = np.searchsorted(columns, [start, start + _MATRIX_COLUMNS])
        incidence = np.zeros(
            (len(sets.sizes), min(_MATRIX_COLUMNS, width - start)), dtype=np.float32
        )
        incidence[rows[low:high], columns[low:high] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
