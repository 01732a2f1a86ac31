"""Test positive-unlabelled (PU) toxicity learning. Generated texts use made-up insults."""

from random import Random
from zlib import crc32

import numpy as np

from opsflow.llm.arrays import Ragged
from opsflow.llm.jobs import toxicity_scores
from opsflow.llm.tables import read_corpus_table
from opsflow.llm.toxicity import (
    PuTrainingConfig,
    fit_non_negative_pu,
    train_toxicity_model,
)
from tests.comparing import collect_rows
from tests.llm.corpus import generate_text, with_clashing_columns

DOCS_SCHEMA = "doc_id bigint, text string"


def test_detects_unlabelled_toxic_documents(table):
    rng = Random(5)
    insults = ["grumblewort", "snarkfang", "blightface"]
    texts = {n: generate_text(rng, 60) for n in range(600)}
    toxic_ids = set(range(0, 600, 6))
    texts |= {n: f"{texts[n]} {rng.choice(insults)}!" for n in toxic_ids}
    edge_cases = [(600, None), (601, ""), (None, "no id"), (0, texts[0]), (1, texts[1])]
    docs = with_clashing_columns(table(DOCS_SCHEMA, [*texts.items(), *edge_cases]))
    positives = table("doc_id bigint", zip([*range(0, 600, 12), 0, None, 9999]))
    model = train_toxicity_model(
        docs, positives, 1 / 6, PuTrainingConfig(documents_per_classifier=350)
    )

    long_text = generate_text(rng, 100_000)
    unseen_docs = table(
        DOCS_SCHEMA, [(700, f"{long_text} SNARKFANG"), (701, "those grumbleworts")]
    )
    scores = collect_rows(
        docs.select(*unseen_docs.columns)
        .union(unseen_docs)
        .select("doc_id", model.score("text"))
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.5} == toxic_ids | {
        700,
        701,
    }


def test_class_prior_determines_whether_term_predicts_toxicity():
    positives = Ragged.of_sizes(np.zeros(10, dtype=int), np.ones(10, dtype=int))
    unlabelled = Ragged.of_sizes(np.zeros(30, dtype=int), np.arange(100) < 30)

    def compute_margin(prior: float) -> float:
        return fit_non_negative_pu(
            positives, unlabelled, prior, np.ones(1), PuTrainingConfig()
        ).sum()

    assert compute_margin(0.05) < 0 < compute_margin(0.25)


def test_scores_are_zero_without_training_examples(table):
    docs = table(DOCS_SCHEMA, [(1, "some text"), (2, None)])
    empty_docs = table(DOCS_SCHEMA, [])
    for model in (
        train_toxicity_model(docs, empty_docs, 0.1),
        train_toxicity_model(empty_docs, docs, 0.1),
    ):
        assert collect_rows(docs.select(model.score("text"))) == [(0.0,), (0.0,)]


def test_predicts_held_out_sample_labels(spark, sample_dir):
    labels = dict(
        collect_rows(read_corpus_table(spark, sample_dir, "labels"), "doc_id", "toxic")
    )
    rows = collect_rows(toxicity_scores(spark, sample_dir))
    assert all(
        held_out == (crc32(str(n).encode()) % 5 == 0) for n, held_out, _, _ in rows
    )
    holdout_results = [
        (labels[n], predicted)
        for n, held_out, _, predicted in rows
        if held_out and n in labels
    ]
    assert np.mean([predicted for label, predicted in holdout_results if label]) >= 0.6
    assert (
        np.mean([predicted for label, predicted in holdout_results if not label])
        <= 0.05
    )
