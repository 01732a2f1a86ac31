"""Filter URLs with manual rules, falling back to association rules mined from labelled URLs."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.llm.tables import deduplicate_by_id
from opsflow.operators.joins import salted_join
from opsflow.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
_TOKENS_PER_GROUP = 3


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule whose ``host/path`` matches a host and its subdomains by path prefix."""

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or "/" not in self.pattern:
            raise ValueError(f"expected allow or block and a host/path, not {self}")

    def fits(self, host: Column, path: Column) -> Column:
        domain, _, prefix = self.pattern.partition("/")
        return F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(
            f"/{prefix}"
        )


@dataclass(frozen=True)
class RuleMiningConfig:
    """Configuration for :func:`mine_block_rules`.

    A rule combines up to ``tokens_per_rule`` tokens. The blocked URLs it matches must number at
    least ``min_urls`` and make up at least ``min_support`` of all labelled URLs and
    ``min_confidence`` of the URLs it matches.
    """

    min_support: float = 0.001
    min_urls: int = 3
    min_confidence: float = 0.9
    tokens_per_rule: int = 3


def split_url(url: Column | str) -> tuple[Column, Column, Column]:
    """Return the ASCII-lower-cased host, the path and the query; all empty if ``://`` is missing."""
    host, path, query = (
        F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    return (
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path,
        query,
    )


def tokenize_url(url: Column | str) -> Column:
    """Return a URL's distinct lower-cased words, prefixed by component, such as ``host:casino``."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        words = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(*map(tokenize_component, ("host", "path", "query"), split_url(url)))
    )


def mine_block_rules(
    labelled_df: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Use FP-growth to mine token combinations that predict that a ``url`` is ``blocked``.

    Returns each rule's ``tokens``, ``confidence``, ``support`` and ``key`` (its rarest token).
    Rules that are supersets of another rule are pruned. All other qualifying rules are returned,
    with counts computed over all tokens of all URLs.

    Rows with a null url or label are ignored, as are other columns. Duplicate urls count once and
    are treated as blocked if any of their rows is. Empty input returns no rules.
    """
    urls_df = materialize(
        labelled_df.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
        .select(
            F.xxhash64("url").alias("id"),
            "blocked",
            tokenize_url("url").alias("tokens"),
        )
    )
    num_urls = urls_df.count()
    # Subtract 0.5 so that rounding in FP-growth cannot raise the minimum count.
    min_count = max(math.ceil(config.min_support * num_urls), config.min_urls) - 0.5
    count_aggs = F.count("*").alias("urls"), F.count_if("blocked").alias("blocked_urls")
    has_min_support = F.col("blocked_urls") >= min_count
    confidence = F.col("blocked_urls") / F.col("urls")

    url_tokens_df = urls_df.select("id", "blocked", F.explode("tokens").alias("key"))
    token_counts_df = materialize(
        url_tokens_df.groupBy("key").agg(*count_aggs).where(has_min_support)
    )
    # Exclude tokens that already qualify as rules, since their supersets would be pruned.
    baskets_df = materialize(
        salted_join(
            url_tokens_df,
            token_counts_df.where(confidence < config.min_confidence),
            ["key"],
            "id",
        )
        .groupBy("id", "blocked")
        .agg(F.sort_array(F.collect_list("key")).alias("basket"))
    )
    itemsets_df = materialize(
        _mine_frequent_itemsets(
            baskets_df.where("blocked"), min_count, config.tokens_per_rule
        )
        .withColumn("key", F.explode("tokens"))
        .join(token_counts_df, "key")
        .groupBy("tokens")
        .agg(F.min(F.struct("urls", "key"))["key"].alias("key"))
    )
    rules_df = materialize(
        salted_join(
            baskets_df.withColumn("key", F.explode("basket")),
            itemsets_df,
            ["key"],
            "id",
        )
        .where(F.size(F.array_except("tokens", "basket")) == 0)
        .groupBy("tokens", "key")
        .agg(*count_aggs)
        .unionByName(token_counts_df.withColumn("tokens", F.array("key")))
        .where(has_min_support & (confidence >= config.min_confidence))
        .withColumns(
            {
                "confidence": confidence,
                "support": F.col("blocked_urls") / max(num_urls, 1),
            }
        )
        .select("tokens", "confidence", "support", "key")
    )
    matched_df = _with_matching_rules(
        rules_df.withColumn("id", F.array_join("tokens", " ")), rules_df
    )
    return materialize(
        matched_df.where(F.size("fitting") == 1).select(*rules_df.columns)
    )


def _mine_frequent_itemsets(
    baskets_df: DataFrame, min_count: float, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` ``tokens`` found in at least ``min_count`` baskets.

    FP-growth would enumerate all 2^n subsets of a frequent ``basket`` of n tokens. To avoid this,
    long baskets are split into groups, with one transaction per combination of ``max_size`` groups.
    Each target itemset appears in at least one of these, so it is never undercounted. Overcounting
    is possible, so the result may also include infrequent itemsets.
    """
    num_groups = F.greatest(
        F.ceil(F.size("basket") / _TOKENS_PER_GROUP).cast("int"), F.lit(max_size)
    )
    group_tokens = F.slice(
        "basket", F.col("last") * _TOKENS_PER_GROUP + 1, _TOKENS_PER_GROUP
    )
    transactions_df = baskets_df.withColumns(
        {"last": F.lit(-1), "items": F.array().cast("array<string>")}
    )
    for remaining in range(max_size, 0, -1):
        next_groups = F.sequence(F.col("last") + 1, num_groups - remaining)
        transactions_df = transactions_df.withColumn("last", F.explode(next_groups))
        transactions_df = transactions_df.withColumn(
            "items", F.concat("items", group_tokens)
        )
    transactions_df = materialize(transactions_df.select("items"))
    fp_growth = FPGrowth(
        minSupport=min(min_count / max(transactions_df.count(), 1), 1.0),
        numPartitions=baskets_df.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets_df = fp_growth.fit(transactions_df).freqItemsets.where(
        F.size("items").between(2, max_size)
    )
    return itemsets_df.select(F.sort_array("items").alias("tokens"))


def filter_urls(
    pages_df: DataFrame, manual_rules: Sequence[UrlRule], mined_rules_df: DataFrame
) -> DataFrame:
    """Assign an allow or block verdict to each page's ``url``.

    The longest matching manual rule takes precedence, with ties resolved in favour of blocking. If
    none matches, a url is blocked when it contains all tokens of a mined rule. Returns ``page_id``,
    ``host``, ``path``, the manual ``rule``, the ``verdict``, and the ``mined_rule`` with the
    highest ``confidence``, with ties broken by support.

    A url that is null or has no ``://`` has an empty host and path, and is allowed. Null ids are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    host, path, _ = split_url("url")
    urls_df = deduplicate_by_id(
        pages_df.select("page_id", "url"), "page_id", "url"
    ).select(
        F.col("page_id").alias("id"),
        host.alias("host"),
        path.alias("path"),
        tokenize_url("url").alias("tokens"),
    )
    ranked_rules = sorted(
        manual_rules, key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK)
    )
    match_exprs = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.pattern, rule.verdict])
        )
        for rule in ranked_rules
    ]
    manual_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    best_mined_rule = F.array_max("fitting")
    return _with_matching_rules(urls_df, mined_rules_df).select(
        F.col("id").alias("page_id"),
        "host",
        "path",
        manual_match[0].alias("rule"),
        F.coalesce(
            manual_match[1], F.when(best_mined_rule.isNull(), ALLOW), F.lit(BLOCK)
        ).alias("verdict"),
        F.array_join(best_mined_rule["tokens"], " ").alias("mined_rule"),
        best_mined_rule["confidence"].alias("confidence"),
    )


def _with_matching_rules(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add a ``fitting`` array of the rules that match each ``id``'s ``tokens``.

    Rules are looked up in an inverted index keyed by their rarest token, so a row is only compared
    with rules whose rarest token it contains. ``fitting`` is null if there are no such candidates.
    """
    index_df = rules_df.select(
        "key", F.struct("confidence", "support", "tokens").alias("rule")
    )
    probes_df = df.select("id", F.explode("tokens").alias("key"))
    candidates_df = (
        salted_join(probes_df, index_df, ["key"], "id")
        .groupBy("id")
        .agg(F.collect_list("rule").alias("fitting"))
    )
    matching_rules = F.filter(
        "fitting", lambda r: F.size(F.array_except(r["tokens"], "tokens")) == 0
    )
    return df.join(candidates_df, "id", "left").withColumn("fitting", matching_rules)
