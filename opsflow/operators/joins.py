"""Join helpers for nullable, skewed and wildcard keys."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import all_of
from opsflow.operators.tasks import estimate_size_bytes

_MAX_HOT_KEYS = 256
_MAX_BROADCAST_KEYS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join. The columns of ``left`` come first, in their original order.

    Null-safe keys are hashed differently from grouping keys, so a side that was just aggregated is
    shuffled again. Adaptive query execution needs that shuffle to split a skewed partition.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`join_on`, salting hot keys to handle skew in ``facts``.

    A key with enough rows to fill several shuffle partitions gets that many salt values, and its
    row in ``table`` is replicated for each. The salt is a hash of ``spread_by``, a column that
    distinguishes the key's rows. Hot keys are detected eagerly, in one pass over the keys of
    ``facts``. ``how`` must not preserve unmatched rows of ``table``.
    """
    if _is_broadcastable(facts) or _is_broadcastable(table):
        return join_on(facts, table, keys, how)
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(facts.schema[name].dataType) for name in keys]
    )
    if not (hot_keys := _find_hot_keys(facts, key_hash)):
        return join_on(facts, table, keys, how)
    map_entries = ", ".join(
        f"{hash_value}L, {count}" for hash_value, count in hot_keys.items()
    )
    num_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({map_entries})"), key_hash), F.lit(1)
    )
    return join_on(
        facts.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts)),
        table.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _find_hot_keys(facts: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each key hash that exceeds one shuffle partition to the number it would fill.

    Uses a fixed-size frequent-items sketch to avoid shuffling the keys.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k_expr = F.expr(f"approx_top_k(key, {_MAX_HOT_KEYS}, {8 * _MAX_HOT_KEYS})")
    total_rows, top_keys = (
        facts.select(key_hash.alias("key")).agg(F.count("*"), top_k_expr).first()
    )
    salt_counts = {
        key: math.ceil(count * num_partitions / total_rows)
        for key, count in top_keys or []
    }
    return {key: count for key, count in salt_counts.items() if count > 1}


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to rows whose integer ``key`` is in ``keys_df``, without shuffling it.

    This is only an optimization for a subsequent join. If there are too many keys to broadcast,
    all rows between the minimum and maximum key are kept.
    """
    keys = keys_df.select(key)
    key_count, min_key, max_key = keys.agg(F.count(key), F.min(key), F.max(key)).first()
    in_range = table.where(F.col(key).between(min_key, max_key))
    if key_count > _MAX_BROADCAST_KEYS:
        return in_range
    return in_range.join(F.broadcast(keys), key, "left_semi")


def join_rules(
    requests: DataFrame,
    rules: DataFrame,
    exact: Sequence[str],
    optional: Sequence[str],
    optional_few: Sequence[str] = (),
) -> DataFrame:
    """Join each request to its matching rules, treating a null in a rule as a wildcard.

    Columns in ``exact`` must be equal. For each column in ``optional``, a request is looked up by
    both its own value and null, which keeps this an equi-join instead of a cross join.
    Low-cardinality columns, such as a protocol, go in ``optional_few``; they are filtered after
    the join, which avoids doubling the probe rows.
    """
    probes = requests
    for column in optional:
        probe_values = F.array_distinct(F.array(F.col(column), F.lit(None)))
        probes = probes.withColumn(f"_rule_{column}", F.explode(probe_values))
    rule_cols = {column: f"_rule_{column}" for column in (*optional, *optional_few)}
    keys = [*exact, *[rule_cols[column] for column in optional]]
    post_join_filter = all_of(
        F.col(rule_cols[column]).isNull() | (F.col(rule_cols[column]) == F.col(column))
        for column in optional_few
    )
    joined = salted_join(
        probes, rules.withColumnsRenamed(rule_cols), keys, F.struct(*probes.columns)
    )
    return joined.where(post_join_filter).drop(*rule_cols.values())
