"""Matching of label selectors to objects without a cross join.

A selector is a list of key/value entries, and matches the objects that have all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.labels import deduplicate_entries
from opsflow.operators.joins import join_on, salted_join
from opsflow.operators.tasks import with_lookup_join_hint
from opsflow.sources.scratch import materialize

MATCH_ALL = "[]"


def selector_id(selector: Column) -> Column:
    """Return a selector's canonical string ID, or :data:`MATCH_ALL` if it is empty or null."""
    return F.to_json(deduplicate_entries(selector))


def match_selectors(objects: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return one row per object and distinct selector that matches its ``labels``.

    ``selectors`` has a ``selector`` column. The result has the object's other columns, and the
    :func:`selector_id` in ``selector``. Every object has a row for :data:`MATCH_ALL`.

    Each selector is indexed by its least frequent entry across all selectors, and is tested only
    against objects with that entry. This avoids a join explosion on common entries such as
    ``env=prod``. The selectors are eagerly materialized and counted, because Spark's size
    estimates would otherwise lead it to broadcast the objects.
    """
    entries = (
        selectors.select(deduplicate_entries(F.col("selector")).alias("required"))
        .distinct()
        .withColumn("entry", F.explode("required"))
    )
    entry_counts = entries.groupBy("entry").agg(F.count("*").alias("shared_by"))
    selector_index = (
        join_on(entries, entry_counts, ["entry"])
        .groupBy("required")
        .agg(F.min(F.struct("shared_by", "entry"))["entry"].alias("entry"))
        .withColumn("selector", F.to_json("required"))
    )
    other_cols = [column for column in objects.columns if column != "labels"]
    matches = (
        objects.withColumn("labels", deduplicate_entries(F.col("labels")))
        .withColumn("entry", F.explode_outer("labels"))
        .transform(
            salted_join,
            with_lookup_join_hint(materialize(selector_index)),
            ["entry"],
            F.struct(*other_cols),
        )
        .where(F.size(F.array_except("required", "labels")) == 0)
    )
    match_all_rows = objects.select(*other_cols, F.lit(MATCH_ALL).alias("selector"))
    return matches.select(*other_cols, "selector").unionByName(match_all_rows)
