"""Exact cosine self-join of embeddings in epsilon grid order (Böhm et al., 2001).

Unit vectors meet a cosine similarity threshold if and only if they are within a distance epsilon,
and projection never increases that distance. Vectors are sorted by their cell in a grid of width
epsilon over the leading principal axes. Intervals of the sorted vectors are joined recursively, by
Spark down to block level and within each task below that. Interval pairs whose bounding boxes are
more than epsilon apart are pruned.

Pruning effectiveness depends on the data. If no axis spreads the vectors over much more than
epsilon, most block pairs are compared and the cost is quadratic, though tasks remain balanced.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.arrays import Ragged
from opsflow.llm.components import EDGE_COUNT_SCHEMA, EdgeCounter, assign_clusters
from opsflow.llm.tables import deduplicate_by_id
from opsflow.operators.joins import salted_join
from opsflow.operators.ranking import with_position
from opsflow.sources.scratch import materialize

_INTERVALS_PER_SPLIT = 16
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)


@dataclass(frozen=True)
class GridJoin:
    """Configuration for :func:`cluster_by_cosine`. Only ``threshold`` affects the result.

    The ``axes`` are fitted on a sample of at most ``sample_rows`` vectors. Each task loads two blocks
    of ``block_rows`` rows and compares intervals of ``leaf_rows`` rows with one matrix product.
    """

    threshold: float = 0.9
    axes: int = 16
    sample_rows: int = 4096
    block_rows: int = 8192
    leaf_rows: int = 512

    @property
    def epsilon(self) -> float:
        """The Euclidean distance equivalent to the cosine threshold, plus a rounding tolerance."""
        return math.sqrt(2 - 2 * self.threshold) + 1e-6


def cluster_by_cosine(embeddings: DataFrame, join: GridJoin = GridJoin()) -> DataFrame:
    """Cluster vectors whose double-precision cosine similarity is at least the threshold.

    Returns each row's ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (true for the row with that id).

    An ``embedding`` that is null, empty or zero, or has a null or non-finite element, matches
    nothing. Vectors of different dimensions never match. Rows with a null id are dropped, rows are
    deduplicated by id, extra columns are ignored, and empty input returns an empty result.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("id"), "embedding")
    vectors = deduplicate_by_id(vectors, "id", "embedding")
    # Spark orders NaN above infinity.
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    unique_vectors = materialize(
        vectors.where(is_finite & F.exists("embedding", lambda x: x != 0))
        .groupBy("embedding")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
    )
    count, max_dim = unique_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    sample = unique_vectors.where(
        F.pmod(F.xxhash64("original"), max(count, 1)) < join.sample_rows
    )
    sample = sample.select("embedding").limit(join.sample_rows).toArrow()["embedding"]
    axes = _fit_principal_axes(
        _l2_normalize(_to_scaled_matrix(sample, max_dim or 1)), join.axes
    )

    sorted_vectors = _sort_by_grid_cell(unique_vectors, axes, join)
    pairs = find_candidate_block_pairs(
        sorted_vectors, math.ceil(count / join.block_rows), axes.shape[1], join.epsilon
    )
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    edge_counts = (
        pair_blocks.join(sorted_vectors.drop("point"), "block")
        .groupBy("left", "right")
        .applyInArrow(
            lambda blocks: _join_blocks(blocks, axes, join), EDGE_COUNT_SCHEMA
        )
    )
    members = salted_join(vectors, unique_vectors, ["embedding"], "id", "left").drop(
        "embedding"
    )
    return assign_clusters(members, edge_counts).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def find_candidate_block_pairs(
    sorted_vectors: DataFrame, blocks: int, axes: int, epsilon: float
) -> DataFrame:
    """Return the ``block`` pairs ``left <= right`` whose bounding boxes are within ``epsilon``.

    Bounding boxes are computed over ``point``. Starting from the full range of blocks, only
    interval pairs within ``epsilon`` are split further.
    """
    bounds = [
        (agg_fn, f"{agg_fn.__name__}_{axis}")
        for axis in range(axes)
        for agg_fn in (F.min, F.max)
    ]
    extents = [
        agg_fn(F.col("point")[i // 2]).alias(name)
        for i, (agg_fn, name) in enumerate(bounds)
    ]
    boxes = materialize(sorted_vectors.groupBy("block").agg(*extents))
    a, b = F.col("left_box"), F.col("right_box")
    squared_distance = sum(
        F.greatest(
            a[f"min_{i}"] - b[f"max_{i}"], b[f"min_{i}"] - a[f"max_{i}"], F.lit(0.0)
        )
        ** 2
        for i in range(axes)
    )
    pairs = (
        sorted_vectors.sparkSession.range(1).select("id", "id").toDF("left", "right")
    )
    span = 1
    while span < blocks:
        span *= _INTERVALS_PER_SPLIT
    while span > 1:
        span //= _INTERVALS_PER_SPLIT
        box = F.struct(*[agg_fn(name).alias(name) for agg_fn, name in bounds])
        intervals = boxes.groupBy(F.floor(F.col("block") / span)).agg(box)
        for side in ("left", "right"):
            first_child = F.col(side) * _INTERVALS_PER_SPLIT
            children = F.explode(
                F.sequence(first_child, first_child + _INTERVALS_PER_SPLIT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                intervals.toDF(side, f"{side}_box"), side
            )
        is_candidate = (F.col("left") <= F.col("right")) & (
            squared_distance <= epsilon**2
        )
        pairs = materialize(pairs.where(is_candidate).select("left", "right"))
    return pairs


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling rows by powers of two so squares cannot overflow."""
    vectors = Ragged.from_arrow(embeddings)
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < vectors.sizes[:, None]] = vectors.values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fit_principal_axes(sample: np.ndarray, n_axes: int) -> np.ndarray:
    centred = sample - sample.sum(axis=0) / max(len(sample), 1)
    return np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :n_axes].copy()


def _sort_by_grid_cell(
    unique_vectors: DataFrame, axes: np.ndarray, join: GridJoin
) -> DataFrame:
    """Add each vector's projected ``point``, its ``position`` in grid order, and its ``block``."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = _l2_normalize(_to_scaled_matrix(embeddings, len(axes))) @ axes
        return Ragged.of_sizes(
            points.ravel(), np.full(len(points), axes.shape[1])
        ).to_arrow()

    cell = F.array(
        *[F.floor(F.col("point")[i] / join.epsilon) for i in range(axes.shape[1])]
    )
    projected = unique_vectors.withColumn("point", project("embedding")).withColumn(
        "cell", cell
    )
    sorted_vectors = with_position(projected, ["cell", "original"]).drop("cell")
    return sorted_vectors.withColumn(
        "block", F.floor((F.col("position") - 1) / join.block_rows)
    )


def _join_blocks(rows: pa.Table, axes: np.ndarray, join: GridJoin) -> pa.Table:
    """Count the similarity edges within one block or between two blocks."""
    rows = rows.sort_by("position")
    vectors = _to_scaled_matrix(rows["embedding"], len(axes))
    dims = Ragged.from_arrow(rows["embedding"]).sizes
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    points = _l2_normalize(vectors) @ axes
    unit_f32 = _l2_normalize(vectors).astype(np.float32)
    prefilter_threshold = join.threshold - (len(axes) + 2) * _FLOAT32_EPSILON
    edge_counter = EdgeCounter(rows)

    @cache
    def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        interval_points = points[interval.start : interval.stop]
        return interval_points.min(axis=0), interval_points.max(axis=0)

    def compare_leaves(a: range, b: range) -> None:
        """Prefilter pairs in single precision, then verify the candidates in double precision."""
        is_candidate = (
            unit_f32[a.start : a.stop] @ unit_f32[b.start : b.stop].T
            >= prefilter_threshold
        )
        left = a.start + np.flatnonzero(is_candidate.any(axis=1))
        right = b.start + np.flatnonzero(is_candidate.any(axis=0))
        cosine = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(sq_norms[left, None] * sq_norms[right])
        )
        is_valid_pair = (left[:, None] < right) & (dims[left, None] == dims[right])
        left_matches, right_matches = np.nonzero(
            is_valid_pair & (cosine >= join.threshold)
        )
        edge_counter.add(left[left_matches], right[right_matches])

    def split_interval(interval: range) -> list[range]:
        if len(interval) <= join.leaf_rows:
            return [interval]
        return [interval[: len(interval) // 2], interval[len(interval) // 2 :]]

    def join_intervals(a: range, b: range) -> None:
        (a_low, a_high), (b_low, b_high) = get_bounding_box(a), get_bounding_box(b)
        gaps = np.maximum(np.maximum(a_low - b_high, b_low - a_high), 0)
        if a.start > b.start or gaps @ gaps > join.epsilon**2:
            return
        if max(len(a), len(b)) <= join.leaf_rows:
            compare_leaves(a, b)
            return
        for a_half in split_interval(a):
            for b_half in split_interval(b):
                join_intervals(a_half, b_half)

    n_left_rows = np.count_nonzero(rows["block"].to_numpy() == rows["left"][0].as_py())
    join_intervals(
        range(n_left_rows), range(n_left_rows, len(rows)) or range(n_left_rows)
    )
    return edge_counter.table()
