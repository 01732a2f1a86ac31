"""Synthetic text generators and pure-Python reference implementations of the operators."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.words import WORD_PATTERN

_SYLLABLES = "ba de fi go hu ka lé mi no pu ra se tü vo".split()

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "id row rows key score block copies original tokens turns spans label".split()
)

#: Disables automatic broadcasting so that joins are shuffled and salted as they are at scale.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").lower())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add non-comparable map columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        dict.fromkeys(_INTERNAL_COLUMN_NAMES, F.create_map(F.lit("x"), F.lit(1)))
    )


def classes(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to its connected component (the smallest reachable ID) and its degree."""
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return {
        node: (components[node], sum(node in edge for edge in edges))
        for node in components
    }
