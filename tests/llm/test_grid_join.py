"""Test the cosine similarity join against a brute-force all-pairs comparison."""

from math import inf, nan

import numpy as np

from opsflow.llm.grid_join import (
    GridJoin,
    find_candidate_block_pairs,
    cluster_by_cosine,
)
from tests.comparing import collect_rows
from tests.llm.corpus import classes, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_components_and_edge_counts_match_brute_force(table):
    vectors = np.random.default_rng(1).normal(size=(300, 7))
    vectors[200:240], vectors[240:250] = vectors[0], 3 * vectors[1:11]
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = [
        tuple(pair)
        for pair in np.argwhere(np.triu(normalized @ normalized.T >= 0.9, 1)).tolist()
    ]
    vectors[5] *= 1e300
    vectors[6] *= 1e-300
    invalid_vectors = [
        None,
        [],
        [0.0] * 7,
        [nan] * 7,
        [inf] * 7,
        [None, *vectors[0, 1:]],
    ] * 2
    lower_dim_vectors = [vectors[0, :6].tolist(), (2 * vectors[0, :6]).tolist()]
    rows = list(enumerate([*vectors.tolist(), *lower_dim_vectors, *invalid_vectors]))
    embeddings = with_clashing_columns(
        table(VECTORS_SCHEMA, [*rows, rows[0], (None, rows[1][1])])
    )

    actual = collect_rows(
        cluster_by_cosine(embeddings, GridJoin(block_rows=13, leaf_rows=3))
    )
    expected = classes(range(len(rows)), [*edges, (300, 301)])
    assert sorted(actual) == [
        (i, n, min_id, i == min_id) for i, (min_id, n) in expected.items()
    ]


def test_candidate_pairs_exclude_distant_blocks(spark):
    collinear_points = spark.range(400).selectExpr(
        "id div 10 AS block", "array(double(id)) AS point"
    )
    pairs = collect_rows(
        find_candidate_block_pairs(collinear_points, blocks=40, axes=1, epsilon=2)
    )
    assert sorted(pairs) == [(a, b) for a in range(40) for b in (a, a + 1) if b < 40]


def test_empty_input_returns_no_components(table):
    assert collect_rows(cluster_by_cosine(table(VECTORS_SCHEMA, []))) == []
