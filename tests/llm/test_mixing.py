"""Test source targets against hand-computed values, and sampling against a sort-based reference."""

from math import inf, log, nan

from pyspark.sql import functions as F

from opsflow.llm.jobs import plan_mix
from opsflow.llm.mixing import mix_sources, replicate_documents, compute_source_targets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns

SIZES_SCHEMA = "doc_id bigint, source string, size bigint, quality double"
WEIGHTS_SCHEMA = "source string, weight double"


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(table):
    sizes = [("a", 10), ("b", 100), ("c", 890), (None, 0)]
    weights = table(WEIGHTS_SCHEMA, [("a", 1), ("b", 1), ("c", 1), (None, 1)])
    targets = compute_source_targets(
        table("source string, source_size long", sizes), weights
    )
    assert dict(collect_rows(targets, "source", "target")) == {
        "a": 30,
        "b": 300,
        "c": 670,
        None: 0,
    }


def test_takes_full_epochs_then_samples_remainder_in_key_order(spark, table):
    rows = [
        (n, "ab"[n % 4 == 0], 1 + n % 50, (1.0, 5.0)[n % 3 == 0]) for n in range(4000)
    ]
    mix = collect_rows(
        mix_sources(
            table(SIZES_SCHEMA, rows),
            table(WEIGHTS_SCHEMA, [("a", 1), ("b", 2)]),
            seed=7,
        )
    )
    hashes = dict(
        collect_rows(spark.range(4000).select("id", F.xxhash64(F.lit(7), "id")))
    )
    sampling_keys = {
        n: -log(((hashes[n] % 2**64 >> 12) + 0.5) / 2**52) / quality
        for n, _, _, quality in rows
    }
    total_size = sum(row[2] for row in rows)
    expected = {}
    for source, share in (("a", 1 / 3), ("b", 2 / 3)):
        source_docs = sorted(
            (sampling_keys[n], n, size) for n, name, size, _ in rows if name == source
        )
        epochs, remaining = divmod(
            share * total_size, sum(size for _, _, size in source_docs)
        )
        for _, n, size in source_docs:
            expected[n], remaining = epochs + (size / 2 < remaining), remaining - size
        assert (
            abs(sum(row[6] for row in mix if row[1] == source) - share * total_size)
            <= 25
        )
    assert {row[0]: row[5] for row in mix} == expected
    high_quality, low_quality = (
        [expected[r[0]] for r in rows if r[1::2] == ("a", quality)]
        for quality in (5, 1)
    )
    assert sum(high_quality) / len(high_quality) > 2 * sum(low_quality) / len(
        low_quality
    )


def test_short_documents_compensate_for_long_document_at_budget_cutoff(table):
    # Each source has one 3000-token document and 2000 tokens across short documents.
    targets = {f"s{n}": (1000, 1900, 3100, 4000, 2400, 2700)[n % 6] for n in range(48)}
    doc_sizes = [(source, size) for source in targets for size in [3000, *[10] * 200]]
    docs = table(
        SIZES_SCHEMA,
        [(n, source, size, 1.0) for n, (source, size) in enumerate(doc_sizes)],
    )
    budget = sum(targets.values()) / (5000 * len(targets))
    mix = mix_sources(docs, table(WEIGHTS_SCHEMA, targets.items()), budget)
    nearest_feasible = {2400: 2000, 2700: 3000}
    expected = {
        source: nearest_feasible.get(target, target)
        for source, target in targets.items()
    }
    assert dict(collect_rows(mix.groupBy("source").agg(F.sum("taken")))) == expected


def test_handles_nulls_invalid_values_and_duplicate_rows(table):
    rows = [
        (1, None, 4, None),
        (2, None, 4, nan),
        (3, None, 4, inf),
        (4, None, 4, -1.0),
    ]
    rows += [
        (5, "empty", None, 1.0),
        (6, "unweighted", 12, 1.0),
        rows[0],
        (None, None, 9, 1.0),
    ]
    weights = table(
        WEIGHTS_SCHEMA, [(None, 1), ("empty", 5), ("unweighted", None), ("absent", 1)]
    )
    mix = mix_sources(with_clashing_columns(table(SIZES_SCHEMA, rows)), weights)
    assert sorted(collect_rows(mix, "doc_id", "taken")) == [
        *enumerate([8, 8, 8, 4, 0, 0], start=1)
    ]
    docs = table(
        "doc_id bigint, epoch string, copies string", [(1, "x", "y"), (6, "x", "y")]
    )
    assert sorted(collect_rows(replicate_documents(docs, mix))) == [
        (1, 1, "y"),
        (1, 2, "y"),
    ]


def test_weights_are_assigned_in_source_name_order_with_nulls_last(table):
    texts = {
        "b": "w " * 69_998,
        "Z": "w w\x0bw " * 5000,
        None: "w\n" * 60_000,
        "a": "w w",
    }
    rows = [(n, text, source) for n, (source, text) in enumerate(texts.items())]
    docs = table(
        "doc_id bigint, text string, source string",
        [*rows, (8, None, "a"), (9, "", "a")],
    )
    mix = plan_mix(
        docs, table("doc_id bigint, quality int", [(0, 1), (0, None), (None, 0)])
    )
    unit_target = (140_000 - 6) / 5
    expected = [
        ("Z", 10_000, unit_target),
        ("a", 2, 6.0),
        ("b", 69_998, 3 * unit_target),
        (None, 60_000, unit_target),
    ]
    assert_same_rows(
        set(collect_rows(mix, "source", "source_size", "target")), expected
    )


def test_empty_input_returns_empty_mix(table):
    assert (
        collect_rows(mix_sources(table(SIZES_SCHEMA, []), table(WEIGHTS_SCHEMA, [])))
        == []
    )
