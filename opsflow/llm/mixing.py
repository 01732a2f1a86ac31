"""Mixes sources to target weights: full epochs first, then a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis (2006). Each document draws an exponential key with its
quality as the rate, and documents are selected in key order until the budget is exhausted.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from opsflow.llm.tables import deduplicate_by_id, materialize_for_join
from opsflow.llm.words import WORD_PATTERN
from opsflow.operators.joins import join_on, salted_join
from opsflow.sources.scratch import materialize

# Keys are sorted within bands (range buckets), each holding at most about 1/1000 of a source.
_BANDS_PER_DOUBLING = 256
_QUALITY_RANGE = (1e-12, 1e12)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``docs`` has ``doc_id``, ``source``, ``size`` in tokens and a ``quality`` weight; ``weights``
    has a ``weight`` for each ``source``. The sources share ``budget`` times the total token count,
    see :func:`compute_source_targets`. Returns ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, the number of ``copies`` and the tokens ``taken``. A document's sampling key depends
    only on ``seed``, its id and its quality.

    Documents are never split. If a budget runs out within a long document, more or fewer short
    documents are sampled to compensate. A source therefore misses its target by at most the
    fraction ``tolerance`` if it has enough short documents, and never by more than half a document.

    A null source is treated like any other. A null or negative size counts as 0. A null or NaN
    quality defaults to 1, and documents with non-positive quality are sampled last. Ties are broken
    by id. Rows with a null id are dropped, ids are deduplicated, other columns are ignored, and
    empty input gives an empty result.
    """
    docs = docs.select(
        "doc_id",
        "source",
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.coalesce(
            F.nanvl(F.col("quality").cast("double"), F.lit(1.0)), F.lit(1.0)
        ).alias("rate"),
    )
    docs = deduplicate_by_id(docs, "doc_id", "size", "source", "rate")
    source_sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (
        compute_source_targets(source_sizes, weights, budget, max_epochs)
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    keyed_docs = (
        salted_join(docs, targets, ["source"], "doc_id")
        .withColumn(
            "key",
            -F.ln(uniform) / F.least(F.greatest("rate", min_quality), max_quality),
        )
        .withColumn("short", F.col("size") / 2 <= tolerance * F.col("target"))
    )
    return (
        _with_sample_flag(
            materialize(_with_prefix_sums(keyed_docs).drop("key", "rate"))
        )
        .withColumn("copies", F.col("epochs") + F.col("drawn").cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def _with_prefix_sums(keyed_docs: DataFrame) -> DataFrame:
    """Add per-source token prefix sums ``short_before`` and ``long_before``, and ``short_total``.

    Each prefix sum is in key order: the total of earlier bands plus the running total within the
    document's own band, excluding the document itself.
    """
    short_size = F.col("size") * F.col("short").cast("long")
    sizes = {"short_before": short_size, "long_before": F.col("size") - short_size}
    banded_docs = keyed_docs.withColumn(
        "band", F.floor(F.log2("key") * _BANDS_PER_DOUBLING)
    )
    source_window = Window.partitionBy("source")
    band_offsets = (
        banded_docs.groupBy("source", "band")
        .agg(*[F.sum(size).alias(name) for name, size in sizes.items()])
        .select(
            "source",
            "band",
            F.sum("short_before").over(source_window).alias("short_total"),
            *[
                _exclusive_prefix_sum(F.col(name), source_window.orderBy("band")).alias(
                    name
                )
                for name in sizes
            ],
        )
    )
    band_window = Window.partitionBy("source", "band").orderBy("key", "doc_id")
    prefix_sums = {
        name: F.col(name) + _exclusive_prefix_sum(size, band_window)
        for name, size in sizes.items()
    }
    return (
        join_on(banded_docs, band_offsets, ["source", "band"])
        .withColumns(prefix_sums)
        .drop("band")
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value


def _with_sample_flag(docs: DataFrame) -> DataFrame:
    """Flag as ``drawn`` the documents sampled to fill ``rest``, the target left after full epochs.

    The long document that straddles the cutoff is included or excluded according to which error
    short documents can better offset, or on a tie by rounding to the nearer boundary. Short
    documents then fill the remaining budget.
    """
    half_size = F.col("size") / 2
    remaining = F.col("rest") - F.col("long_before")
    excess = F.greatest(F.col("size") - remaining, F.lit(0))
    shortfall = F.greatest(remaining - F.col("short_total"), F.lit(0))
    midpoint_fits = F.col("short_before") + half_size < remaining
    is_long_sampled = F.when(excess == shortfall, midpoint_fits).otherwise(
        excess < shortfall
    )
    long_tokens = F.when(~F.col("short") & is_long_sampled, F.col("size")).otherwise(0)
    long_totals = docs.groupBy("source").agg(F.sum(long_tokens).alias("spent"))
    is_short_sampled = F.col("short_before") + half_size < F.col("rest") - F.col(
        "spent"
    )
    is_sampled = F.when(F.col("short"), is_short_sampled).otherwise(is_long_sampled)
    return salted_join(docs, long_totals, ["source"], "doc_id").withColumn(
        "drawn", is_sampled
    )


def compute_source_targets(
    source_sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Return each ``source`` and ``source_size`` with its ``target``, a weighted budget share.

    A target is capped at ``max_epochs`` times its source size, and the excess is redistributed by
    weight until no source exceeds its cap. A source without a positive weight gets a target of 0;
    duplicate weight rows for a source are summed.
    """
    source_weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = materialize(join_on(source_sizes, source_weights, ["source"], "left"))
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        remaining = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_tokens_per_weight,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            target = F.least(cap, weight * tokens_per_weight).alias("target")
            return sources.select("source", "source_size", target)
        tokens_per_weight = next_tokens_per_weight


def replicate_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs`` per copy, with a 1-based ``epoch``.

    An existing ``epoch`` column in ``docs`` is overwritten. Ids must be unique.
    """
    copy_counts = materialize_for_join(
        mix.where(F.col("copies") > 0).select("doc_id", "copies")
    )
    return (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(copy_counts, "doc_id")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
        )
        .select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
        .select("row.*")
    )
