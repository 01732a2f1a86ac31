"""Job entry points that run each operator on its full input table in ``data_dir``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.logic import lookup_value
from opsflow.llm import chat, mixing, secret_scan, url_filter, warc
from opsflow.llm.decontamination import to_completion_tasks, build_contamination_report
from opsflow.llm.grid_join import GridJoin, cluster_by_cosine
from opsflow.llm.lsh_forest import LshForestConfig, cluster_by_jaccard
from opsflow.llm.passages import remove_repeated_passages
from opsflow.llm.secret_examples import generate_synthetic_findings
from opsflow.llm.tables import read_corpus_table
from opsflow.llm.toxicity import ToxicityModel, train_toxicity_model
from opsflow.operators.ranking import with_position
from opsflow.sources.scratch import materialize, resolve_output_dir

# Sampling weight of a document in the data mix, by quality label.
QUALITY_WEIGHTS = {1: 4.0, 0: 1.0}
UNLABELLED_WEIGHT = 2.0


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    url_labels: str,
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Allow or block each page using manual rules, falling back to rules mined from labelled URLs.

    ``url_labels`` is the path to a Parquet table with ``url`` and ``blocked`` columns. ``rules``
    maps patterns such as ``example.com/ads/`` to allow or block.
    """
    manual_rules = [
        url_filter.UrlRule(verdict, pattern)
        for pattern, verdict in (rules or {}).items()
    ]
    mined_rules = url_filter.mine_block_rules(spark.read.parquet(url_labels))
    return url_filter.filter_urls(
        read_corpus_table(spark, data_dir, "pages"), manual_rules, mined_rules
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items leaked in each document."""
    items = to_completion_tasks(read_corpus_table(spark, data_dir, "benchmark"))
    return build_contamination_report(
        read_corpus_table(spark, data_dir, "documents"), items
    )


def chat_examples(
    spark: SparkSession, data_dir: str, keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example per assistant turn, with all preceding turns as context."""
    return chat.expand_replies(
        read_corpus_table(spark, data_dir, "conversations"), keep_unanswered
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return cluster_by_jaccard(
        read_corpus_table(spark, data_dir, "documents"), LshForestConfig(threshold)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``<output_dir>/warc``, then read them back to build an index."""
    warc_dir = f"{resolve_output_dir(spark, output_dir)}/warc"
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    return warc.build_payload_index(warc.read_warc(spark, warc_dir)).drop(
        "path", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", _held_out(), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity."""
    return cluster_by_cosine(
        read_corpus_table(spark, data_dir, "embeddings"), GridJoin(threshold)
    )


def secret_findings(
    spark: SparkSession, data_dir: str, reviewed: str | None = None
) -> DataFrame:
    """Find candidate credentials in the documents and classify them with the random forest.

    ``reviewed`` is the path to a Parquet table of labelled findings that replaces the built-in
    synthetic training examples.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    labelled = spark.read.parquet(reviewed) if reviewed else None
    return secret_scan.scan_secrets(docs, secret_model(docs, labelled))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = (1, 2, 3),
    seed: int = 0,
) -> DataFrame:
    """Plan a corpus-sized data mix, assigning ``weights`` round-robin to sources sorted by name."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return plan_mix(docs, labels, weights, seed)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the training split. Non-toxic labels only affect the class prior."""
    train_labels = labels.where(~_held_out())
    is_toxic = F.col("toxic") == 1
    (prior,) = train_labels.agg(F.avg(is_toxic.cast("int"))).first()
    return train_toxicity_model(docs, train_labels.where(is_toxic), prior or 0.0)


def secret_model(
    docs: DataFrame, labelled: DataFrame | None
) -> secret_scan.SecretModel:
    """Train a secret classifier with the corpus dictionary, on ``labelled`` or synthetic findings."""
    dictionary = secret_scan.build_corpus_dictionary(docs)
    findings = generate_synthetic_findings(dictionary) if labelled is None else labelled
    return secret_scan.train_secret_model(findings, dictionary)


def plan_mix(
    docs: DataFrame,
    labels: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    seed: int = 0,
) -> DataFrame:
    """Plan a data mix of ``docs`` by word count, upweighting those with a good ``quality`` label."""
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    sources = with_position(
        doc_sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    source_weight = F.get(
        F.lit(list(weights)), ((F.col("position") - 1) % len(weights)).cast("int")
    )
    min_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    quality_weight = F.coalesce(
        lookup_value("label", QUALITY_WEIGHTS), F.lit(UNLABELLED_WEIGHT)
    )
    weighted_docs = doc_sizes.join(min_labels, "doc_id", "left").withColumn(
        "quality", quality_weight
    )
    mix = mixing.mix_sources(
        materialize(weighted_docs),
        sources.withColumn("weight", source_weight),
        seed=seed,
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
