"""Corpus table helpers, including the null and duplicate id handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.sources.scratch import materialize

# Corresponds to a few tens of megabytes.
MAX_BROADCAST_ENTRIES = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(rows: DataFrame, id_col: str, *content: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Among duplicates, the row with the greatest ``content`` columns is kept. Only the ids are
    shuffled to detect duplicates, so a table without any avoids a full-row shuffle.
    """
    non_null_df = rows.where(F.col(id_col).isNotNull())
    counts_df = non_null_df.groupBy(id_col).agg(F.count("*").alias("rows"))
    duplicate_ids_df = counts_df.where(F.col("rows") > 1).select(id_col)
    if duplicate_ids_df.count() == 0:
        return non_null_df
    duplicate_ids_df = materialize(duplicate_ids_df.withColumnRenamed(id_col, "id"))
    is_duplicate = non_null_df[id_col] == duplicate_ids_df["id"]
    deduplicated_df = (
        non_null_df.join(duplicate_ids_df, is_duplicate, "left_semi")
        .groupBy(id_col)
        .agg(F.max_by(F.struct("*"), F.struct(id_col, *content)).alias("row"))
    )
    return non_null_df.join(duplicate_ids_df, is_duplicate, "left_anti").union(
        deduplicated_df.select("row.*")
    )


def get_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, then apply :func:`deduplicate_by_id`."""
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return deduplicate_by_id(texts_df, "doc_id", "text")


def materialize_for_join(results_df: DataFrame, entries: Column | int = 1) -> DataFrame:
    """Materialize small per-document results before joining them to the texts.

    Results with at most ``MAX_BROADCAST_ENTRIES`` entries are broadcast to avoid shuffling the
    texts. Otherwise Spark chooses the join strategy. ``entries`` is the number of entries per row.
    """
    materialized_df = materialize(results_df)
    (total_entries,) = materialized_df.agg(F.sum(F.lit(entries))).first()
    return (
        F.broadcast(materialized_df)
        if (total_entries or 0) <= MAX_BROADCAST_ENTRIES
        else materialized_df
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` against ``excluded_df`` on ``doc_id``, preserving its schema."""
    ids_df = materialize_for_join(excluded_df.select(F.col("doc_id").alias("id")))
    return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["id"], "left_anti")
