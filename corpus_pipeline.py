"""Prepares a training corpus from the ``documents`` table, in five stages.

Each stage reads the previous stage's output from a table materialized in the cluster's shared
storage, so losing an executor never recomputes a completed stage. Every stage drops rows with a
null ``doc_id``, deduplicates by id (keeping the row with the greatest text), allows null and empty
texts, and preserves other columns regardless of their names. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.llm import jobs
from opsflow.llm.decontamination import to_completion_tasks, find_leaks
from opsflow.llm.lsh_forest import cluster_by_jaccard
from opsflow.llm.mixing import replicate_documents
from opsflow.llm.secret_scan import redact_secrets, scan_secrets
from opsflow.llm.tables import deduplicate_by_id, read_corpus_table, exclude_documents
from opsflow.session import build_session
from opsflow.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on confirmed toxic documents."""
    docs = _deduplicate_docs(docs)
    model = jobs.toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    docs = _deduplicate_docs(docs)
    return exclude_documents(docs, cluster_by_jaccard(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    docs = _deduplicate_docs(docs)
    benchmark_tasks = to_completion_tasks(read_corpus_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, find_leaks(docs, benchmark_tasks))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker, keeping the documents that contain them."""
    docs = _deduplicate_docs(docs)
    return redact_secrets(docs, scan_secrets(docs, jobs.secret_model(docs, None)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate each document according to the mix plan, numbering its copies in ``epoch``."""
    docs = _deduplicate_docs(docs)
    return replicate_documents(
        docs, jobs.plan_mix(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_credentials),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _deduplicate_docs(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, "doc_id", "text", "source")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the corpus")
    options = parser.parse_args()
    run(build_session("opsflow corpus"), options.data_dir).write.parquet(
        options.output_dir
    )
