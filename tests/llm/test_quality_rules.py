"""Test text quality metrics against a pure-Python reference, and host classification on synthetic hosts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starplate.llm import queries, statements
from starplate.llm.quality_rules import evaluate_documents
from starplate.llm.shrinkage import overall_rate, with_posterior_rate
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.rows import table

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id, text, *_):
    text = text or ""
    word_pattern = re.compile(r"[^ \t\n\v\f\r]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_random_and_edge_case_texts(
    spark, without_broadcast, only_sql
):
    rng = random.Random(6)
    parts = ["a "] * 12 + [
        "b\n",
        "\n",
        "\t",
        "\v",
        "\r\n",
        "#",
        "\xa0",
        "\x1c",
        "\U0001f600",
    ]
    rows = [(n, "".join(rng.choices(parts, k=n))) for n in range(150)]
    rows += [(n, "a " * n) for n in (7, 8, 9, 19, 20, 50_000)] + edge_case_rows()
    result_df = evaluate_documents(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        result_df.select(*METRIC_COLUMNS), [reference_metrics(*row) for row in rows]
    )


def test_host_is_blocked_or_trusted_only_with_sufficient_evidence(
    spark, without_broadcast
):
    outcome_counts = {f"usual{n}": (45, 5) for n in range(40)} | {
        "farm": (5, 45),
        "unlucky": (1, 2),
        None: (2, 30),
    }
    outcome_counts |= {"journal": (198, 2)}
    texts = random_text(1, 30), random_text(1, 30).replace(" ", "$$$ ")
    rows = [
        (outcome, texts[outcome], "en", host)
        for host, counts in outcome_counts.items()
        for outcome, count in enumerate(counts)
        for _ in range(count)
    ]
    rows += [(2, "too short", "en", host) for host in ("usual0", "journal")]
    result_df = evaluate_documents(documents(spark, rows))
    drop_counts = {f"usual{n}": 5 for n in range(40)} | {
        "usual0": 6,
        "farm": 50,
        "unlucky": 2,
        None: 30,
        "journal": 1,
    }
    assert_same_rows(
        result_df.where("NOT kept").groupBy("host").count(), drop_counts.items()
    )
    outlier_hosts_df = (
        result_df.where("host_verdict != 'ordinary'")
        .select("host", "host_verdict")
        .distinct()
    )
    assert_same_rows(outlier_hosts_df, [("farm", "blocked"), ("journal", "trusted")])


@pytest.mark.parametrize("weight", [5, 50])
def test_shrinkage_recovers_prior_and_reduces_estimation_error(spark, weight):
    rng = np.random.default_rng(weight)
    rates = rng.beta(0.2 * weight, 0.8 * weight, 4000)
    trials = rng.integers(1, 60, 4000)
    rows = zip(rates.tolist(), trials.tolist(), rng.binomial(trials, rates).tolist())
    groups_df = table(spark, rows, truth="double", trials="bigint", failures="bigint")
    result = (
        with_posterior_rate(groups_df.withColumn("prior_rate", overall_rate(groups_df)))
        .toArrow()
        .to_pandas()
    )
    assert result.prior_weight[0] == pytest.approx(weight, rel=0.2)
    assert ((result.rate - result.truth) ** 2).mean() < (
        (result.failures / result.trials - result.truth) ** 2
    ).mean()
    assert (abs(result.rate - result.truth) < 2 * result.rate_sd).mean() > 0.93


def test_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.document_quality(spark, data_dir),
        statements.DOCUMENT_QUALITY_SQL,
        data_dir,
    )
