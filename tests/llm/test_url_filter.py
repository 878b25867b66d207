"""Test site rules on hand-written cases, and mined rules against brute-force itemset counts. All URLs are fictitious."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from cohortlift.llm.url_filter import (
    ITEMSET_LIMIT,
    classify_urls,
    mine_rules,
    url_verdicts,
)
from cohortlift.session import materialize
from tests.builders import values
from tests.llm.corpus import PAGES_SCHEMA, table, with_conflicting_columns

LABELS_SCHEMA = pa.schema({"url": pa.string(), "blocked": pa.bool_()})


def generate_labelled_urls(seed, count):
    """Generate (url, blocked) pairs, blocking all "casino" URLs and the "download" pages of the "free" host."""
    rng, rows = random.Random(seed), []
    for index in range(count):
        host = rng.choice(["casino", "free", "news", "shop"])
        page = rng.choice(["download", "about", "home"])
        rows.append(
            (
                f"http://{host}.test/{page}/{seed}{index:04}",
                host == "casino" or (host, page) == ("free", "download"),
            )
        )
    return rows


@pytest.fixture(scope="module")
def rules(spark):
    rows = [
        *generate_labelled_urls(1, 300),
        *generate_labelled_urls(1, 50),
        (None, True),
        ("http://news.test/", None),
    ]
    return materialize(
        mine_rules(with_conflicting_columns(table(spark, LABELS_SCHEMA, rows)))
    )


def test_mined_rules_are_minimal_confident_itemsets(rules):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in generate_labelled_urls(1, 300):
        host, tld, *path = re.findall(r"\w+", url)[1:]
        tokens = [f"host:{host}", f"host:{tld}", *(f"path:{word}" for word in path)]
        subsets = [
            frozenset(subset)
            for size in range(1, 5)
            for subset in combinations(tokens, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    confident = {
        items
        for items, support in blocked_counts.items()
        if support >= 3 and support >= 0.95 * total_counts[items]
    }
    minimal = {
        items: blocked_counts[items]
        for items in confident
        if not any(other < items for other in confident)
    }
    assert {
        frozenset(rule["items"]): rule.support for rule in rules.collect()
    } == minimal
    assert set(minimal) == {
        frozenset(["host:casino"]),
        frozenset(["host:free", "path:download"]),
    }


@pytest.mark.parametrize(
    "limit", [ITEMSET_LIMIT, 0], ids=["all frequent sets", "length by length"]
)
def test_rules_for_long_urls_match_brute_force(spark, limit):
    rng = random.Random(0)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for index in range(240):
        # Only x and y together are predictive, though individually they are the weakest tokens. A few labels are noisy.
        if index < 100:
            words, is_blocked = [*rng.sample("abcdefghijk", 10), "x", "y"], index >= 4
        elif index < 120:
            words, is_blocked = rng.sample("abcdefghijk", 10), False
        else:
            words, is_blocked = [rng.choice("xy")], False
        rows.append((f"http://{index}/{'/'.join(words)}", is_blocked))
        tokens = sorted(f"path:{word}" for word in words)
        subsets = [
            subset
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    confident = {
        items: n / total_counts[items]
        for items, n in blocked_counts.items()
        if n >= 3 and n / total_counts[items] >= 0.95
    }
    expected = [
        (list(items), blocked_counts[items], confidence)
        for items, confidence in confident.items()
        if all(
            confident.get(subset, 0) < confidence
            for size in range(len(items))
            for subset in combinations(items, size)
        )
    ]
    mined = mine_rules(table(spark, LABELS_SCHEMA, rows), itemset_limit=limit).select(
        "items", "support", "confidence"
    )
    assert sorted(map(tuple, mined.collect())) == sorted(expected)
    assert (["path:x", "path:y"], 96, 0.96) in expected


def test_tokens_that_always_occur_together_are_not_combined(spark):
    host = ".".join(map(str, range(20)))
    path = "/".join(map(str, range(20)))
    labels_by_url = {
        f"http://{host}/{path}": True,
        f"http://{host}/": False,
        f"http://other/{path}": False,
    }
    rows = [
        (f"{url}?{url_index}{variant}", labels_by_url[url])
        for url_index, url in enumerate(labels_by_url)
        for variant in range(5)
    ]
    mined = [
        tuple(rule["items"])
        for rule in mine_rules(table(spark, LABELS_SCHEMA, rows)).collect()
    ]
    assert sorted(mined) == sorted(
        (f"host:{left}", f"path:{right}") for left in range(20) for right in range(20)
    )


def test_rules_classify_unseen_urls(spark, rules):
    urls, labels = zip(*generate_labelled_urls(2, 200), strict=True)
    classified_df = classify_urls(table(spark, PAGES_SCHEMA, enumerate(urls)), rules)
    assert values(classified_df, "page_id", "verdict") == list(
        enumerate("block" if label else "allow" for label in labels)
    )


def test_longest_matching_site_rule_takes_precedence(spark, rules):
    cases = {
        "HTTP://WWW.Example.ORG/es/x?a=/b#c": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://casino.com/fr": ("casino.com", "/fr", None, "block"),
        "a://É.COM/de/\nb://c": ("É.com", "/de/\nb://c", "com/de/", "block"),
        "http://x.net/"
        + "ab/" * 50_000: ("x.net", "/" + "ab/" * 50_000, None, "allow"),
        "casino.com/de/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, enumerate(cases))), rules
    )
    assert [
        row[1:]
        for row in values(classified_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(cases.values())


def test_rows_with_duplicate_or_null_ids_are_classified_independently(spark, rules):
    rows = [
        (page_id, url)
        for page_id in (None, 1)
        for url in ["http://casino.test/"] * 2 + ["http://news.test/"]
    ]
    expected = [
        (page_id, verdict)
        for page_id in (None, 1)
        for verdict in ("allow", "block", "block")
    ]
    assert (
        values(
            classify_urls(table(spark, PAGES_SCHEMA, rows), rules), "page_id", "verdict"
        )
        == expected
    )


def test_handles_empty_labels_and_empty_pages(spark):
    empty_rules = mine_rules(table(spark, LABELS_SCHEMA, []))
    assert values(
        classify_urls(
            table(spark, PAGES_SCHEMA, [(1, "http://casino.test/")]), empty_rules
        ),
        "verdict",
    ) == ["allow"]
    assert classify_urls(table(spark, PAGES_SCHEMA, []), empty_rules).isEmpty()


def test_query_blocks_only_spam_hosts_when_no_site_rule_matches(spark, data_root):
    classified_pages = url_verdicts(spark, f"{data_root}/sf0.1").collect()
    assert (
        len(classified_pages)
        == spark.read.parquet(f"{data_root}/sf0.1/pages.parquet").count()
    )
    for page in classified_pages:
        if page.rule is None:
            assert (page.verdict == "block") == bool(
                re.search(r"\b(casino|bets|ads|spam|pills|adult)\b", page.host)
            )
