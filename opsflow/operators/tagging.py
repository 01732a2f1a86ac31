"""Evaluation of multiple filters in a single table scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import any_of, matching_condition_names


def tag_matches(
    df: DataFrame, conditions: Mapping[str, Column], tag_col: str
) -> DataFrame:
    """Return each row once per matching condition, with the condition's name in ``tag_col``.

    Supports streaming DataFrames. The combined filter is applied first for predicate pushdown.
    """
    matching = df.where(any_of(conditions.values()))
    return matching.select(
        F.explode(matching_condition_names(conditions)).alias(tag_col), "*"
    )
