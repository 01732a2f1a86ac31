"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic benchmarks."""

from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from opsflow.llm.bm25 import BlockMaxIndex, with_impacts
from opsflow.llm.decontamination import (
    LeakSearchConfig,
    to_completion_tasks,
    build_contamination_report,
    find_leaks,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import replace_random_words, generate_text, with_clashing_columns

DOCS_SCHEMA = "doc_id bigint, text string"
ITEMS_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.9])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    impacts = rng.random((90, 40)) * (rng.random((90, 40)) < np.linspace(0.7, 0.1, 40))
    impacts /= impacts.sum(axis=1, keepdims=True)
    entry, term = np.nonzero(impacts)
    postings = pa.table({"entry": entry, "term": term, "impact": impacts[entry, term]})
    index = BlockMaxIndex(postings, block_size)
    query_term_mask = rng.random((60, 40)) < rng.random((60, 1))
    query, term = np.nonzero(query_term_mask)
    actual = index.search(
        np.tile(query, 2), np.tile(index.lookup.positions(term), 2), threshold
    )
    scores = query_term_mask @ impacts.T
    expected = [(q, e, scores[q, e]) for q, e in np.argwhere(scores >= threshold)]
    assert expected
    assert_same_rows(zip(*actual, strict=True), expected)


def test_impacts_are_normalized_by_entry_bm25_self_score(table):
    rows = [(1, 10, 2, 3), (1, 20, 1, 3), (2, 20, 1, 1)]
    postings = table("entry long, term long, frequency long, length int", rows)
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare = log(2) * 2 / (2 + length_norm)
    common = log(1.2) / (1 + length_norm)
    expected = [
        (1, 10, rare / (rare + common)),
        (1, 20, common / (rare + common)),
        (2, 20, 1.0),
    ]
    assert_same_rows(
        collect_rows(with_impacts(postings), "entry", "term", "impact"), expected
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 12_000])
def test_detects_injected_items_without_flagging_clean_documents(table, shard_bytes):
    rng = Random(3)
    question, answer, essay, short_question = (
        generate_text(rng, n) for n in (30, 20, 300, 12)
    )
    items = [
        (1, question, answer),
        (2, essay, None),
        (None, short_question, "yes"),
        (4, None, ""),
    ] * 2

    def pad_with_filler(text: str, prefix_words: int = 100) -> str:
        return f"{generate_text(rng, prefix_words)} {text} {generate_text(rng, 45)}"

    texts = [
        pad_with_filler(f"{question}\n{answer}", 80_000),
        pad_with_filler(question.upper().replace(" ", "!! ")),
        answer,
        pad_with_filler(replace_random_words(rng, essay, 20)),
        f"{short_question}? Yes.",
        pad_with_filler(" ".join(sorted(question.split()))),
        pad_with_filler(" ".join(essay.split()[:40]) + " yes"),
        "",
        None,
    ]
    docs = with_clashing_columns(
        table(DOCS_SCHEMA, [*enumerate(texts), (2, answer), (None, answer)])
    )
    items = with_clashing_columns(table(ITEMS_SCHEMA, items))
    leaks = find_leaks(docs, items, LeakSearchConfig(shard_bytes=shard_bytes))
    assert sorted(collect_rows(leaks, "doc_id", "item_id", "leaked")) == [
        (0, 1, "question_and_answer"),
        (1, 1, "question"),
        (2, 1, "answer"),
        (3, 2, "question"),
        (4, None, "question_and_answer"),
    ]


def test_long_verbatim_excerpt_is_a_leak_regardless_of_item_coverage(table):
    rng = Random(5)
    short_item = generate_text(rng, 48).split()
    long_item = generate_text(rng, 400).split()
    benchmark = table(
        "item_id bigint, text string",
        [(1, " ".join(short_item)), (2, " ".join(long_item))],
    )
    excerpts = [
        short_item[-33:],
        long_item[293:306],
        long_item[:13],
        long_item[294:306],
    ]
    texts = [
        " ".join([generate_text(rng, 70), *excerpt, generate_text(rng, 70)])
        for excerpt in excerpts
    ]
    leaks = find_leaks(
        table(DOCS_SCHEMA, [*enumerate(texts)]), to_completion_tasks(benchmark)
    )
    expected = [(0, 1, "excerpt"), (1, 2, "excerpt"), (2, 2, "excerpt")]
    assert sorted(collect_rows(leaks, "doc_id", "item_id", "leaked")) == expected


def test_multi_shard_search_uses_single_pass_without_broadcast(
    spark, table, monkeypatch
):
    rng = Random(6)
    items = [
        (item_id, generate_text(rng, 30), generate_text(rng, 10))
        for item_id in range(6)
    ]
    docs = table(DOCS_SCHEMA, [(item_id, question) for item_id, question, _ in items])
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    leaks = find_leaks(
        docs, table(ITEMS_SCHEMA, items), LeakSearchConfig(shard_bytes=3000)
    )
    assert (
        leaks._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    )
    assert sorted(collect_rows(leaks, "doc_id", "item_id")) == [
        (item_id, item_id) for item_id in range(6)
    ]


def test_empty_inputs_report_no_leaks(table):
    report = build_contamination_report(
        table(DOCS_SCHEMA, [(1, "a b c d e")]), table(ITEMS_SCHEMA, [])
    )
    assert collect_rows(report) == [(1, False, 0, [])]
    assert (
        collect_rows(
            build_contamination_report(
                table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, [(1, "a b c d e")])
            )
        )
        == []
    )


def test_completion_tasks_use_text_suffix_as_answer(table):
    benchmark = table(
        "item_id bigint, text string", [(1, "a b c\nd e f g h"), (2, None)]
    )
    assert sorted(collect_rows(to_completion_tasks(benchmark))) == [
        (1, "a b c d e f", "g h"),
        (2, "", ""),
    ]
