"""End-to-end corpus pipeline tests. The texts, toxic phrase and credential are synthetic."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from opsflow.sources.scratch import materialize
from tests.building import build_arrow_table
from tests.comparing import collect_rows
from tests.llm.corpus import replace_random_words, generate_text, with_clashing_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(folder, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, table, tmp_path):
    rng = Random(8)
    texts = {doc_id: generate_text(rng, 100) for doc_id in range(300)}
    toxic_ids = set(range(0, 300, 10))
    benchmark_text = generate_text(rng, 40)
    secret = "5d0c9e17ab43f682c7e1"
    texts |= {doc_id: f"{texts[doc_id]} you grumblewort" for doc_id in toxic_ids}
    texts |= {
        301: texts[1],
        302: replace_random_words(rng, texts[1], 1),
        303: None,
        304: "",
    }
    texts |= {
        2: f"{texts[2]} {benchmark_text}",
        3: f"password={secret} {texts[3]}",
        305: "la " * 50_000,
    }
    rows = [
        (doc_id, text, None, (None, "web")[doc_id % 2], None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id in toxic_ids)) for doc_id in range(200)]
    data_dir = write_corpus(
        tmp_path, labels=[*labels, ()], benchmark=[(1, benchmark_text), ()]
    )

    edge_case_docs = with_clashing_columns(
        table(SCHEMAS["documents"], [rows[5], (None, "no id")])
    )
    docs, expected = with_clashing_columns(table(SCHEMAS["documents"], rows)), dict(
        texts
    )
    dropped_by_stage = {
        "toxicity": toxic_ids,
        "near_duplicates": {301, 302},
        "decontamination": {2},
    }
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs.union(edge_case_docs), data_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_by_stage.get(name, ())
        }
        if name == "secrets":
            expected[3] = expected[3].replace(secret, "[SECRET]")
        assert docs.dtypes == edge_case_docs.dtypes
        assert sorted(collect_rows(docs, "doc_id", "text")) == sorted(expected.items())
    assert collect_rows(docs.where("doc_id = 3"), "n_chars") == [(len(expected[3]),)]

    mixed_rows = collect_rows(
        mix_stage(spark, docs.union(edge_case_docs), data_dir),
        "doc_id",
        "epoch",
        "text",
    )
    assert len(set(mixed_rows)) == len(mixed_rows) and all(
        expected[doc_id] == text for doc_id, _, text in mixed_rows
    )
    copy_counts = Counter(doc_id for doc_id, _, _ in mixed_rows)
    assert {copy_counts[doc_id] for doc_id in expected if doc_id % 2 == 0} == {3}
    assert {copy_counts[doc_id] for doc_id in expected if doc_id % 2 == 1} == {0, 1}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    corpus = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert corpus.columns == ["doc_id", "text", "lang", "source", "n_chars", "epoch"]
    assert collect_rows(corpus) == []
