"""Cluster similar rows into connected components without materializing all matching pairs.

A similarity join first deduplicates each group of identical rows to one representative, its
``original``. Each task then compares representatives and emits the output of an
:class:`EdgeCounter`: one row per matched representative, regardless of its degree.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.operators.joins import salted_join
from opsflow.sources.scratch import materialize

EDGE_COUNT_SCHEMA = "original long, links long, root long"


class EdgeCounter:
    """Counts edges per row within one task and tracks connectivity with union-find."""

    def __init__(self, rows: pa.Table):
        self._ids = rows["original"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._links = np.zeros(len(rows), dtype=np.int64)
        self._roots = np.arange(len(rows))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge for each pair of row indices. Each pair must be added at most once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]

    def table(self) -> pa.Table:
        """Return the rows that have at least one edge, with schema :data:`EDGE_COUNT_SCHEMA`."""
        columns = {
            "original": self._ids,
            "links": self._links,
            "root": self._ids[self._roots],
        }
        return pa.table(
            {name: values[self._links > 0] for name, values in columns.items()}
        )


def assign_clusters(members: DataFrame, edge_counts: DataFrame) -> DataFrame:
    """Return each member's ``id``, ``n_links`` (degree) and ``class_id`` (its cluster's minimum id).

    ``members`` maps each ``id`` to its representative (``original``) and the size of its group of
    exact duplicates (``copies``). Both are null for rows excluded from matching.
    """
    edge_counts = materialize(edge_counts)
    degrees = edge_counts.groupBy("original").agg(F.sum("links").alias("links"))
    roots = find_connected_components(edge_counts.select("original", "root")).toDF(
        "original", "root"
    )
    members = materialize(members.withColumn("original", F.coalesce("original", "id")))
    joined = salted_join(
        members, degrees.join(roots, "original", "left"), ["original"], "id", "left"
    )
    return joined.select(
        "id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias(
            "n_links"
        ),
        F.coalesce("root", "original").alias("class_id"),
    )


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's minimum node, as ``parent``.

    The minimum nodes themselves are omitted. Each iteration hooks every node to its minimum
    neighbour, shortcuts it to its grandparent, and rewires the remaining edges to the parents of
    their endpoints (Liu and Tarjan, 2019). The edge count never grows, and each iteration is
    materialized, so losing an executor requires recomputing at most one iteration.
    """
    edges = materialize(_orient_edges(edge_list))
    while True:
        unconverged = materialize(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        joined = salted_join(
            edges, unconverged.toDF("parent", "above"), ["parent"], "node", "left"
        )
        joined = joined.join(unconverged, "node", "left")
        is_min_parent = F.coalesce("least", "parent") == F.col("parent")
        rewired_edges = joined.select(
            F.when(is_min_parent, F.col("node")).otherwise(F.col("least")),
            F.coalesce("above", "parent"),
        )
        edges = materialize(_orient_edges(rewired_edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").where(F.col("a") != F.col("b"))
    return (
        pairs.select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("node", "parent")
        .distinct()
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with multiple parents, or a parent and a child. ``least`` is the minimum parent."""
    endpoints = edges.union(edges.select("parent", F.lit(None)))
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("least"), F.count("*").alias("edges")
    )
    return nodes.where(F.col("least").isNotNull() & (F.col("edges") > 1)).drop("edges")
