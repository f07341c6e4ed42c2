"""Test URL rule matching against a pure-Python reference, and reputation scoring on synthetic hosts."""

import random
import re

import numpy as np
import pytest

from starplate.llm.url_filter import (
    SIBLING_CORRELATION,
    evaluate_urls,
    compute_reputations,
)
from tests.compare import as_tuples, assert_same_rows
from tests.llm.corpus import with_clashing_columns
from tests.rows import table

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def make_pages_df(spark, urls):
    return table(spark, enumerate(urls), page_id="bigint", url="string")


def make_outcomes_df(spark, outcome_counts):
    rows = [
        (f"http://{host}/", is_bad)
        for host, counts in outcome_counts.items()
        for is_bad, count in zip((False, True), counts)
        for _ in range(count)
    ]
    return table(
        spark,
        [*rows, (None, True), ("no scheme", True), ("http://a.com", None)],
        url="string",
        bad="boolean",
    )


def reference_rule_match(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith("." + rule[: rule.index("/")])
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, RULES.get(rule, "allow")


def test_longest_matching_rule_takes_precedence(spark, only_sql):
    rng = random.Random(7)
    parts = [
        ["http://", "HTTPS://", "://", "", "a?b=ftp://"],
        ["", "www.", "my", "É.", "a\n.", "user@"],
        [
            "example.net",
            "Example.COM",
            "net",
            "planet",
            "x.org",
            "example.net:80",
            "example.net.",
            "[::1]",
            "",
        ],
        [
            "",
            "/",
            "/en",
            "/en/",
            "/EN/",
            "/de/x",
            "/fr/\n",
            "/x/en/",
            "?/en/",
            "#/fr/",
            "/en/?u=http://a.com/",
        ],
    ]
    urls = [None, "", "http://a.net/" + "x" * 100_000] + [
        "".join(map(rng.choice, parts)) for _ in range(1500)
    ]
    result_df = evaluate_urls(
        with_clashing_columns(make_pages_df(spark, urls)),
        with_clashing_columns(make_outcomes_df(spark, {})),
        RULES,
    )
    expected = [
        (page_id, *reference_rule_match(url)) for page_id, url in enumerate(urls)
    ]
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_reputation_requires_evidence_and_is_inherited_by_unseen_hosts(
    spark, without_broadcast
):
    outcome_counts = {
        f"www.site{n}.{suffix}": (27, 3)
        for n in range(10)
        for suffix in ("com", "org", "co.uk")
    }
    outcome_counts |= {f"{name}.farm.co.uk": (2, 28) for name in "abc"} | {
        f"site{n}.test": (1, 29) for n in range(6)
    }
    outcome_counts |= {
        "unlucky.com": (0, 1),
        "good.farm.co.uk": (300, 3),
        "bad.org": (0, 50),
    }
    expected = {
        "http://www.site1.co.uk/": "allow",
        "http://a.farm.co.uk/": "block",
        "http://me@A.farm.co.uk.:8080/": "block",
        "http://fresh.farm.co.uk/": "block",
        "http://good.farm.co.uk/": "allow",
        "http://fresh.test/": "block",
        "http://fresh.com/": "allow",
        "http://unlucky.com/": "allow",
        "http://unknown.invalid/": "allow",
        "http://bad.org/en/": "block",
        "http://bad.org/fr/": "allow",
    }
    result_df = evaluate_urls(
        make_pages_df(spark, expected), make_outcomes_df(spark, outcome_counts), RULES
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"), enumerate(expected.values())
    )


def test_rates_shrink_towards_parent_level(spark):
    def pool_counts(*members):
        return sum(
            np.array([failures, trials]) / (1 + (trials - 1) * SIBLING_CORRELATION)
            for failures, trials in members
        )

    levels = compute_reputations(
        make_outcomes_df(
            spark,
            {"a.x.com": (9, 1), "b.x.com": (2, 8), "y.com": (5, 0), "z.org": (1, 6)},
        )
    )
    reputations = {
        level: {row[level]: row for row in df.collect()} for level, df in levels.items()
    }
    rate = (15 + 0.5) / (32 + 1)
    domain_counts = pool_counts((1, 10), (8, 10))
    evidence = {
        "com": pool_counts(domain_counts, pool_counts((0, 5))),
        "x.com": domain_counts,
        "b.x.com": (8, 10),
    }
    for level, (name, (failures, trials)) in zip(reputations, evidence.items()):
        weight = reputations[level][name].prior_weight
        rate = (failures + weight * rate) / (trials + weight)
        assert reputations[level][name].rate == pytest.approx(rate)


def test_extracts_registered_domains(spark):
    expected = {
        "a.b.c.com": "c.com",
        "a.b.co.uk": "b.co.uk",
        "192.0.2.1:80": "192.0.2.1",
        "localhost": "localhost",
    }
    expected |= {"www.me.blogs.test": "me.blogs.test"}
    pages_df = make_pages_df(spark, [f"http://{host}" for host in expected])
    result_df = evaluate_urls(
        pages_df, make_outcomes_df(spark, {}), shared_suffixes=["blogs.test"]
    )
    assert dict(as_tuples(result_df.select("host", "domain"))) == expected


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    duplicates_df = table(
        spark, [(None, "http://a.net/")] * 2, page_id="bigint", url="string"
    )
    outcomes_df = make_outcomes_df(spark, {"a.net": (1, 0)})
    assert_same_rows(
        evaluate_urls(duplicates_df, outcomes_df, RULES).select("page_id", "verdict"),
        [(None, "block")] * 2,
    )
    assert evaluate_urls(make_pages_df(spark, []), outcomes_df).collect() == []
