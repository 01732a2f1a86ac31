"""Test seeding, chaining and alignment against naive references, and removal of injected passages."""

from itertools import product
from random import Random

import numpy as np
import pytest

from opsflow.llm.alignment import (
    Match,
    find_collinear_chains,
    edit_distance,
    extend_to_length,
)
from opsflow.llm.arrays import Ragged, splitmix64_hash
from opsflow.llm.jobs import repeated_passages
from opsflow.llm.parcels import pack_parcels, unpack_parcels
from opsflow.llm.passages import PassageSearchConfig, remove_repeated_passages
from opsflow.llm.repeats import find_minimizers, find_repeated_runs
from opsflow.llm.tables import read_corpus_table
from tests.comparing import collect_rows
from tests.llm.corpus import generate_text, with_clashing_columns, words_of

DOCS_SCHEMA = "doc_id bigint, text string"


def test_best_chain_score_matches_quadratic_dp():
    for rng in map(Random, range(40)):
        starts = {(rng.randrange(300), rng.randrange(300)) for _ in range(30)}
        matches, best_scores = sorted(Match(x, x + 8, y, y + 8) for x, y in starts), {}
        for match in matches:
            gaps = {
                m: (match.start - m.end, match.source_start - m.source_end)
                for m in best_scores
            }
            candidates = [
                best_scores[m] - 0.1 * sum(gap)
                for m, gap in gaps.items()
                if min(gap) >= 0
            ]
            best_scores[match] = 8 + max([0, *candidates])
        chains = find_collinear_chains(matches, gap_cost=0.1)
        assert chains[0][0] == pytest.approx(max(best_scores.values()))
        assert sorted(match for _, chain in chains for match in chain) == matches


def test_edit_distance_matches_full_dp_matrix():
    for rng in map(Random, range(300)):
        a, b = (rng.choices(range(3), k=rng.randrange(9)) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, start=1):
            prev_row, row = row, [i]
            for j, y in enumerate(b):
                row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        assert edit_distance(a, b, most=4) == (row[-1] if row[-1] <= 4 else None)


def test_minimizers_select_smallest_kmer_in_each_window():
    kmers = Ragged.of_sizes(
        splitmix64_hash(np.arange(160)), np.array([100, 0, 6, 7, 47])
    )
    expected = {
        start + int(kmers.values[start : start + 7].argmin())
        for row_start, row_end in zip(kmers.offsets, kmers.offsets[1:], strict=False)
        for start in range(row_start, row_end - 6)
    }
    assert find_minimizers(kmers, 7).tolist() == sorted(expected)


def test_removes_exact_and_fuzzy_repeats_from_all_but_first_document(table):
    rng = Random(4)
    exact, fuzzy, too_short, self_repeat, filler = (
        generate_text(rng, n) for n in (50, 200, 49, 80, 70_000)
    )
    words = fuzzy.split()
    edited = " ".join(
        [*words[:40], "new", *words[40:90], "other", *words[91:150], *words[152:]]
    )
    texts = {
        -1: f"one {exact} two {generate_text(rng, 60)} {fuzzy} {generate_text(rng, 60)} {too_short}",
        2: f"é\n{exact.upper()}\nend",
        3: f"{filler} {edited} end",
        4: f"start {too_short} end",
        5: f"{self_repeat} {self_repeat}",
        6: f"{exact} x {generate_text(Random(5), 60)} {fuzzy}",
        7: None,
        8: "",
        9: "la " * 400,
        10: "la " * 300,
    }
    docs = with_clashing_columns(
        table(DOCS_SCHEMA, [*texts.items(), (4, texts[4]), (None, self_repeat)])
    )
    rows = {row[0]: row[1:] for row in collect_rows(remove_repeated_passages(docs))}
    deduplicated = {
        2: "é\nend",
        3: f"{filler} end",
        6: f"x {generate_text(Random(5), 60)} ",
        10: "",
    }
    assert {doc_id: row[0] for doc_id, row in rows.items()} == texts | deduplicated
    span = {"start": 2, "end": 2 + len(exact), "source_id": -1, "source_word": 1}
    assert rows[2][1:] == (1, 50, [{**span, "words": 50, "identity": 1.0}])
    assert [(p["words"], p["identity"]) for p in rows[3][3]] == [(199, 195 / 199)]


def test_detects_passage_whose_fragments_first_occur_in_other_documents(table):
    rng, texts = Random(6), {}
    for i in range(10):
        words = generate_text(rng, 50 + i).split()
        texts[i], texts[10 + i] = " ".join(words[:38]), " ".join(words[-38:])
        texts[20 + i], texts[30 + i] = " ".join(words), " ".join(["a", *words, "z"])
    actual = collect_rows(
        remove_repeated_passages(table(DOCS_SCHEMA, [*texts.items()])), "doc_id", "text"
    )
    assert dict(actual) == texts | dict.fromkeys(range(30, 40), "a z")


def test_detects_passages_up_to_max_allowed_edits(table):
    rng, texts = Random(8), {}
    cases = [
        (num_words, range(step - 1, num_words - 2, step))
        for num_words in (52, 99)
        for step in (5, 8)
    ]
    for num_words, edit_percent in [*product((50, 60, 100), (10, 15, 20))] * 10:
        cases.append(
            (
                num_words,
                rng.sample(range(2, num_words - 2), num_words * edit_percent // 100),
            )
        )
    for source_id, (num_words, edit_positions) in enumerate(cases):
        texts[source_id] = generate_text(rng, num_words)
        edited = (
            "new" if i in edit_positions else word
            for i, word in enumerate(texts[source_id].split())
        )
        texts[1000 + source_id] = (
            f"{generate_text(rng, 30)} {' '.join(edited)} {generate_text(rng, 30)}"
        )
    actual = collect_rows(
        remove_repeated_passages(table(DOCS_SCHEMA, [*texts.items()])),
        "doc_id",
        "passages",
    )
    matched_pairs = {
        (doc_id, p["source_id"]) for doc_id, passages in actual for p in passages
    }
    assert matched_pairs == {
        (1000 + source_id, source_id) for source_id in range(len(cases))
    }
    assert all(
        p["words"] >= 50 and p["identity"] >= 0.8
        for _, passages in actual
        for p in passages
    )


def test_seed_parameters_are_derived_from_min_length_and_identity():
    configs = [
        PassageSearchConfig(min_identity=identity) for identity in (0.7, 0.8, 0.98)
    ]
    assert [(config.seed_words, config.window) for config in configs] == [
        (3, 1),
        (4, 1),
        (8, 18),
    ]


def test_repeated_runs_map_each_ngram_to_first_occurrence(table, monkeypatch):
    monkeypatch.setattr("opsflow.llm.repeats._BLOCK_BYTES", 1000)
    rng = Random(7)
    first_occurrences = {}
    expected = set()
    texts = {
        doc_id: rng.choices("abcde", k=rng.randrange(90)) for doc_id in range(-20, 20)
    }
    for doc_id, words in texts.items():
        for offset in range(len(words) - 3):
            first = first_occurrences.setdefault(
                tuple(words[offset : offset + 4]), (doc_id, offset)
            )
            if first[0] < doc_id:
                expected |= {
                    (doc_id, offset + i, first[0], first[1] + i) for i in range(4)
                }
    docs = table(
        DOCS_SCHEMA, [(doc_id, " ".join(texts[doc_id])) for doc_id in reversed(texts)]
    )
    assert expected == {
        (doc_id, start + i, source_id, source_start + i)
        for doc_id, runs in collect_rows(find_repeated_runs(docs, 4))
        for source_id, start, end, source_start in np.reshape(runs, (-1, 4)).tolist()
        for i in range(end - start)
    }


def test_detects_all_exact_repeats_in_sample(spark, sample_dir):
    actual_counts = {
        row[0]: row[3] for row in collect_rows(repeated_passages(spark, sample_dir))
    }
    seen = {}
    exact_counts = dict.fromkeys(actual_counts, 0)
    docs = read_corpus_table(spark, sample_dir, "documents")
    for doc_id, text in sorted(collect_rows(docs, "doc_id", "text")):
        words = words_of(text)
        windows = [hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)]
        repeat_starts = [
            i
            for i, window in enumerate(windows)
            if seen.setdefault(window, doc_id) != doc_id
        ]
        exact_counts[doc_id] = len(
            {position for i in repeat_starts for position in range(i, i + 50)}
        )
    assert any(exact_counts.values())
    assert {
        doc_id
        for doc_id, num_words in exact_counts.items()
        if actual_counts[doc_id] < num_words
    } == set()


def test_empty_input_returns_no_rows(table):
    assert collect_rows(remove_repeated_passages(table(DOCS_SCHEMA, []))) == []


def test_parcels_round_trip_int64_values_across_batch_boundaries():
    hashes = splitmix64_hash(np.arange(3000))
    columns = np.stack(
        [hashes >> np.arange(3000) % 64, np.resize([-(2**63), 2**63 - 1, 0], 3000)]
    )
    packed = pack_parcels(columns, hashes % 700, hashes)
    duplicated = packed.take(np.repeat(np.arange(len(packed)), 2))
    batches = [duplicated[:0], duplicated[:7], duplicated[7:]]
    unpacked = {key: np.hstack(list(parts)) for key, parts in unpack_parcels(batches)}
    assert set(unpacked) == set(hashes % 700)
    for key, rows in unpacked.items():
        expected = np.vstack([(hashes >> 8) % 2**56, columns])[:, hashes % 700 == key]
        assert rows.tolist() == np.tile(expected, 2).tolist()
    assert list(unpack_parcels([pack_parcels(columns[:, :0], hashes[:0])])) == []


def test_extension_skips_search_when_surrounding_context_differs(monkeypatch):
    monkeypatch.setattr(
        "opsflow.llm.alignment._advance", lambda *_: pytest.fail("searched")
    )
    text = list(range(230))
    source = [*range(1000, 1100), *range(100, 130), *range(2000, 2100)]
    fragment = Match(100, 130, 100, 130)
    assert extend_to_length(text, source, fragment, edit_cost=5, words=50) == fragment


def test_reading_result_does_not_serialize_text_to_python_workers(table):
    text = generate_text(Random(9), 60)
    result = remove_repeated_passages(
        table(DOCS_SCHEMA, [(1, text), (2, f"{text} end")])
    )
    assert "InArrow" not in result._jdf.queryExecution().executedPlan().toString()
    assert dict(collect_rows(result, "doc_id", "text")) == {1: text, 2: "end"}
