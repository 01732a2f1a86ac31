"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from opsflow.llm.components import find_connected_components
from opsflow.llm.lsh_forest import (
    LshForestConfig,
    cluster_by_jaccard,
    select_prefix_depth,
)
from opsflow.session import overridden
from tests.comparing import collect_rows
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    classes,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    words_of,
)

DOCS_SCHEMA = "doc_id bigint, text string"


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, text in texts.items()
        if (words := words_of(text))
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    return sorted(
        (i, min_id, n, i == min_id) for i, (min_id, n) in classes(texts, edges).items()
    )


def test_clusters_and_edge_counts_match_brute_force(spark, table):
    rng = Random(1)
    common_text = generate_text(rng, 150)
    long_text = generate_text(rng, 60_000)
    borderline = generate_text(rng, 19)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        *(replace_random_words(rng, common_text, rng.randrange(4)) for _ in range(70)),
        *edit_chain,
        *(generate_text(rng, 40) for _ in range(20)),
        *(long_text, replace_random_words(rng, long_text, 300)),
        *(
            borderline,
            borderline.rsplit(" ", 3)[0],
            borderline.rsplit(" ", 4)[0] + " x",
        ),
        *(None, None, "", " \n", "two words", "TWO\twords", "other words"),
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    rows = [
        *texts_by_id.items(),
        *list(texts_by_id.items())[:3],
        (None, common_text),
        (next(iter(texts_by_id)), None),
    ]
    with overridden(spark, NO_BROADCAST_SETTINGS):
        docs = with_clashing_columns(table(DOCS_SCHEMA, rows))
        actual = collect_rows(
            cluster_by_jaccard(docs, LshForestConfig(block_documents=12))
        )
    assert sorted(actual) == brute_force_clusters(texts_by_id)


def test_empty_input_returns_no_clusters(table):
    assert collect_rows(cluster_by_jaccard(table(DOCS_SCHEMA, []))) == []


def test_prefix_depth_decreases_until_target_recall_is_met():
    config = LshForestConfig(target_recall=0.99)
    assert select_prefix_depth({12: 1000}, config) == 9
    assert select_prefix_depth({12: 980, 6: 15, 3: 5}, config) == 6
    assert select_prefix_depth({12: 1000}, LshForestConfig(threshold=0.95)) == 12
    with pytest.raises(ValueError, match="too few trees"):
        LshForestConfig(threshold=0.1, trees=4)


def test_chain_and_star_graphs_each_form_one_component(table):
    chain = Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, n) for n in range(100, 140)),
        (7, 7),
    ]
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 140), 999], 100
    )
    roots = find_connected_components(table("a long, b long", edges))
    assert sorted(collect_rows(roots)) == list(expected.items())
