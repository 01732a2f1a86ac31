"""Helpers for two-valued Boolean logic and mappings of named conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_not_in(value: Column, excluded_values: Iterable) -> Column:
    """Check if ``value`` is null or not in ``excluded_values``."""
    return value.isNull() | ~value.isin(*excluded_values)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    # Unlike array_compact, array_except supports codegen.
    return F.array_except(F.array(*names), F.array(F.lit(None).cast("string")))


def first_matching_key(conditions: Mapping[object, Column]) -> Column:
    """Return the first key whose condition is true, or null."""
    return F.coalesce(
        *[F.when(condition, key) for key, condition in conditions.items()]
    )


def lookup_value(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is missing."""
    key = F.col(key) if isinstance(key, str) else key
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*[F.lit(x) for item in mapping.items() for x in item]), key
    )
