"""Compare the generic DataFrame operators with brute-force reference results."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsflow.operators.graph import compute_shortest_hops
from opsflow.operators.joins import join_on, join_rules, salted_join
from opsflow.operators.percentiles import exact_percentiles
from opsflow.operators.ranking import greatest_per_key, top_k_per_group, with_position
from opsflow.operators.selectors import MATCH_ALL, match_selectors
from opsflow.session import overridden
from opsflow.sources.schemas import MAP_ENTRIES_TYPE
from tests.building import entries
from tests.comparing import assert_same_rows, collect_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_greatest_per_key_keeps_entire_row_and_ranks_nulls_lowest(table):
    rows = [
        (1, None, "z"),
        (1, 5, None),
        (None, 1, "a"),
        (None, 1, "b"),
        (2, None, None),
    ]
    result_df = greatest_per_key(
        table("k int, rank int, v string", rows), ["k"], ["rank"]
    )
    assert_same_rows(
        collect_rows(result_df), [(1, 5, None), (None, 1, "b"), (2, None, None)]
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_keeps_duplicates(table, k):
    values = Random(1).choices(range(900), k=3000)
    input_df = table(
        "g int, v int", [(1, value) for value in values] + [(2, 7)]
    ).repartition(5)
    expected = [(1, value, i + 1) for i, value in enumerate(sorted(values)[:k])] + [
        (2, 7, 1)
    ]
    assert_same_rows(
        collect_rows(top_k_per_group(input_df, ["g"], [F.asc("v")], k)), expected
    )


def test_positions_are_consecutive_across_partitions(spark):
    with overridden(spark, NO_COALESCE_SETTINGS):
        numbered_df = with_position(spark.range(5000).repartition(7), [F.desc("id")])
    assert sorted(collect_rows(numbered_df)) == [(i, 5000 - i) for i in range(5000)]


def test_exact_percentiles_match_numpy(table):
    rng = Random(2)
    groups = {
        "wide": [rng.lognormvariate(0, 8) * rng.choice([-1, 1]) for _ in range(2000)],
        "narrow": [1000 + rng.random() / 1000 for _ in range(2000)],
        "repeats": rng.choices([0.0, 1.0, 1e300], k=101),
        None: [7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    input_df = table("g string, v double", [*rows, ("wide", None), ("nothing", None)])
    quantiles = {
        "lowest": 0.0,
        "median": 0.5,
        "p95": 0.95,
        "p999": 0.999,
        "highest": 1.0,
    }
    result_df = exact_percentiles(
        input_df.groupBy("g", "v").count(), ["g"], "v", "count", quantiles
    )
    expected = [
        (g, *np.quantile(v, list(quantiles.values())).tolist())
        for g, v in groups.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, how):
    keys = Random(3).choices(
        [None, 1, 2, *range(3, 40)], [30, 30, 30, *[1] * 37], k=2000
    )
    facts_df = table("id int, k int", enumerate(keys))
    lookup_df = table(
        "k bigint, name string", [(k, str(k)) for k in (None, 1, 1, *range(20, 60))]
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_rows = collect_rows(salted_join(facts_df, lookup_df, ["k"], "id", how))
    assert_same_rows(
        salted_rows, collect_rows(join_on(facts_df, lookup_df, ["k"], how))
    )


def test_join_rules_treats_null_optional_keys_as_wildcards(table):
    combinations = list(enumerate(product([1, 2, None], repeat=3)))
    rows = [(row_id, *values) for row_id, values in combinations]
    joined_df = join_rules(
        table("request int, a int, b int, c int", rows),
        table("rule int, a int, b int, c int", rows),
        exact=["a"],
        optional=["b"],
        optional_few=["c"],
    )
    expected = [
        (i, j)
        for (i, request), (j, rule) in product(combinations, repeat=2)
        if request[0] == rule[0]
        and rule[1] in (None, request[1])
        and rule[2] in (None, request[2])
    ]
    assert_same_rows(collect_rows(joined_df, "request", "rule"), expected)


def test_selectors_match_objects_with_all_required_labels(table):
    objects = [(1, entries(env="prod", app="a")), (2, entries(env="prod")), (3, None)]
    selectors = [entries(app=app, env="prod") for app in "aab"] + [None, []]
    selectors += [entries(env="dev") + entries(env="prod")]
    matches_df = match_selectors(
        table(f"id int, labels {MAP_ENTRIES_TYPE}", objects),
        table(f"selector {MAP_ENTRIES_TYPE}", [(selector,) for selector in selectors]),
    )
    app = '{"key":"app","value":"a"}'
    env = '{"key":"env","value":"prod"}'
    expected = [(1, f"[{app},{env}]"), (1, f"[{env}]"), (2, f"[{env}]")]
    assert_same_rows(
        collect_rows(matches_df), expected + [(i, MATCH_ALL) for i in (1, 2, 3)]
    )


def test_shortest_hops_handles_cycles(table):
    cycle = [(i, (i + 1) % 40) for i in range(40)]
    edges_df = table(
        "source int, target int", [*cycle, *cycle, (3, 3), (1, 5), (50, 0)]
    )
    hops_df = compute_shortest_hops(table("node int", [(0,), (0,), (99,)]), edges_df)
    expected = [(i, i if i < 5 else i - 3) for i in range(40)] + [(99, 0)]
    assert_same_rows(collect_rows(hops_df), expected)


@pytest.mark.parametrize("shape", ["long braid", "two-way chain", "chain into a hub"])
def test_shortest_hops_matches_reference_bfs_on_deep_graphs(table, shape):
    rng = Random(9)
    random_edges = [
        (i, i + rng.randint(-9, 9)) for i in rng.sample(range(10, 2000), 25)
    ]
    hub_edges = [edge for i in range(100, 300) for edge in ((22, i), (i, 22))]
    chain_length, extra_edges = {
        "long braid": (2000, random_edges),
        "two-way chain": (100, [(i + 1, i) for i in range(100)]),
        "chain into a hub": (22, hub_edges),
    }[shape]
    edges = [(i, i + 1) for i in range(chain_length)] + extra_edges
    expected, frontier = {}, {0}
    while frontier:
        expected |= dict.fromkeys(frontier, max(expected.values(), default=-1) + 1)
        frontier = {
            target for source, target in edges if source in frontier
        } - expected.keys()
    hops_df = compute_shortest_hops(
        table("node int", [(0,)]), table("source int, target int", edges)
    )
    assert_same_rows(collect_rows(hops_df), expected.items())
    assert len({file.rpartition("/")[0] for file in hops_df.inputFiles()}) < 64


def test_shortest_hops_is_empty_without_seed_nodes(table):
    assert (
        collect_rows(
            compute_shortest_hops(
                table("node int", []), table("source int, target int", [])
            )
        )
        == []
    )
