"""Helpers for labels stored as ``name=value,...`` strings or arrays of key/value entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsflow.functions.logic import all_of


def label(name: str, labels_col: str = "labels") -> Column:
    """Extract a series label's value, or '' if missing. For duplicate names, the last one wins."""
    # With no match, the string keeps its leading comma, so the first field is empty.
    remainder = F.substring_index(
        F.concat(F.lit(","), F.col(labels_col)), f",{name}=", -1
    )
    return F.substring_index(remainder, ",", 1)


def drop_label(name: str) -> Column:
    """Return the ``labels`` string with every label called ``name`` removed."""
    remaining_pairs = F.filter(
        F.split("labels", ","), lambda pair: ~pair.startswith(f"{name}=")
    )
    return F.array_join(remaining_pairs, ",")


def series_of(*metrics: str, **equal_labels: str) -> Column:
    """Match samples by metric name and label values. Use :func:`label` for other predicates."""
    return F.col("metric").isin(*metrics) & all_of(
        label(name) == value for name, value in equal_labels.items()
    )


def filter_entries_by_key(entries: Column | str, key: str) -> Column:
    """Return the entries of a key/value array that match ``key`` exactly."""
    return F.filter(entries, lambda entry: entry["key"] == key)


def first_value(entries: Column | str, key: str) -> Column:
    """Return the value of the first entry with this key, or null."""
    return F.try_element_at(filter_entries_by_key(entries, key), F.lit(1))["value"]


def last_value(entries: Column | str, key: str) -> Column:
    """Return the value of the last entry with this key, or null."""
    return F.try_element_at(filter_entries_by_key(entries, key), F.lit(-1))["value"]


def deduplicate_entries(entries: Column) -> Column:
    """Keep the last entry per non-null key, sorted by key. A null array becomes empty."""
    reversed_keys = F.reverse(entries["key"])
    deduplicated = F.filter(
        entries,
        lambda entry, i: F.array_position(reversed_keys, entry["key"])
        == F.size(entries) - i,
    )
    return F.coalesce(F.sort_array(deduplicated), F.array())
