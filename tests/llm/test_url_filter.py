"""Test manual and mined URL filter rules on synthetic URLs."""

from itertools import combinations, product

import pytest

from opsflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleMiningConfig,
    UrlRule,
    filter_urls,
    mine_block_rules,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"
SITES = list(
    product(["casino", "free", "news", "shop"], ["pills", "games", "help"], range(10))
)


def should_block(host: str, path: str, page_number: int) -> bool:
    return (
        (host == "casino" and page_number > 0)
        or (host, path) == ("free", "pills")
        or page_number == 9
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(f"http://{h}.org/{p}/{n}", should_block(h, p, n)) for h, p, n in SITES]
    edge_cases = [
        (None, True),
        ("http://news.org/", None),
        *[("http://rare.org/", True)] * 50,
    ]
    labelled_urls = with_clashing_columns(
        spark.createDataFrame([*rows, *edge_cases], LABELLED_URLS_SCHEMA)
    )
    return mine_block_rules(labelled_urls, RuleMiningConfig(min_urls=5))


def test_mined_rules_match_brute_force_minimal_rules(mined):
    urls = [
        ({f"host:{h}", "host:org", f"path:{p}"}, should_block(h, p, n))
        for h, p, n in SITES
    ]
    qualifying_rules = {}
    for rule in {
        c for url, _ in urls for n in (1, 2, 3) for c in combinations(sorted(url), n)
    }:
        labels = [blocked for tokens, blocked in urls if tokens.issuperset(rule)]
        if sum(labels) >= 5 and sum(labels) / len(labels) >= 0.9:
            qualifying_rules[rule] = (
                sum(labels) / len(labels),
                sum(labels) / (len(urls) + 1),
            )
    minimal_rules = [
        rule
        for rule in qualifying_rules
        if not any(set(other) < set(rule) for other in qualifying_rules)
    ]
    assert sorted(minimal_rules) == [("host:casino",), ("host:free", "path:pills")]
    expected = [(list(rule), *qualifying_rules[rule]) for rule in minimal_rules]
    assert_same_rows(collect_rows(mined, "tokens", "confidence", "support"), expected)


def test_applies_longest_manual_rule_and_falls_back_to_mined_rules(table, mined):
    manual_rules = [
        UrlRule(ALLOW, "com/"),
        UrlRule(BLOCK, "a.com/en/"),
        UrlRule(ALLOW, "www.a.com/en/"),
    ]
    long_path = "/x" * 100_000 + "/pills"
    expected = {
        "http://M.A.com/en/x?q=/#f": ("m.a.com", "/en/x", "a.com/en/", BLOCK),
        "http://www.a.com/en/": ("www.a.com", "/en/", "www.a.com/en/", ALLOW),
        "http://aa.com/en/": ("aa.com", "/en/", "com/", ALLOW),
        "http://casino.com/": ("casino.com", "/", "com/", ALLOW),
        "http://casino.com?to=http://b/": ("casino.com", "", None, BLOCK),
        f"ftp://ÉZ-free.net{long_path}": ("Éz-free.net", long_path, None, BLOCK),
        "http://free.net/casino": ("free.net", "/casino", None, ALLOW),
        "casino.org/pills": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(expected), *enumerate(expected), (None, "http://a.com/")]
    actual = collect_rows(
        filter_urls(
            with_clashing_columns(table(PAGES_SCHEMA, rows)), manual_rules, mined
        )
    )
    assert [row[1:5] for row in sorted(actual)] == list(expected.values())


def test_empty_inputs_return_no_rules_or_filter_results(table):
    empty_rules = mine_block_rules(table(LABELLED_URLS_SCHEMA, []))
    assert (
        collect_rows(empty_rules)
        == collect_rows(filter_urls(table(PAGES_SCHEMA, []), [], empty_rules))
        == []
    )


def test_rule_mining_uses_all_tokens_of_long_urls(table):
    # Padding tokens have the same confidence as either word; only the word pair qualifies as a rule.
    padding = "/".join(letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz")
    labelled_paths = [(f"{padding}/cheap/watches", True), (f"{padding}/cheap", False)]
    labelled_paths += [
        (f"{padding}/watches", False),
        ("cheap", False),
        ("watches", False),
    ]
    rows = [
        (f"http://a.org/{path}/{n}", blocked)
        for path, blocked in labelled_paths
        for n in range(4)
    ]
    rules = mine_block_rules(table(LABELLED_URLS_SCHEMA, rows))
    expected = [(["path:cheap", "path:watches"], 1.0, 0.2)]
    assert collect_rows(rules, "tokens", "confidence", "support") == expected
