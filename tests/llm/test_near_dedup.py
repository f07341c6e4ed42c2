"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow
import pytest
from pyspark.sql.functions import expr

from starplate.llm import near_dedup, queries, statements
from starplate.llm.minhash import shingle_sets, signatures
from starplate.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.compare import as_tuples, assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def make_near_duplicates(count: int) -> list[tuple]:
    """Generate (doc_id, text) rows by lightly editing earlier texts, so many pairs are near the similarity threshold."""
    rng = random.Random(count)
    texts = [
        random_text(seed, size).split()
        for seed, size in enumerate((12, 30, 70, 70, 150))
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choice(
                [[], ["new"], [random_text(len(texts), 1)]]
            )
        texts.append(words)
    return list(zip(rng.sample(range(10 * count), count), map(" ".join, texts)))


def assert_groups_are_exact(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    groups_df = queries.near_duplicate_groups(spark, str(tmp_path))
    assert_matches_sql(groups_df, statements.NEAR_DUPLICATE_GROUPS_SQL, str(tmp_path))


@pytest.mark.parametrize("size", [6, 60, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    estimates = []
    for seed in range(40):
        words = [f"{seed}-{number}" for number in range(size)]
        texts = pyarrow.array(
            [" ".join(words[: 5 * size // 6]), " ".join(words[size // 6 :])]
        )
        first, second = signatures(shingle_sets(texts, 1), 256)
        assert first.all()
        estimates.append((first == second).mean())
    assert (
        np.mean(estimates) == pytest.approx(2 / 3, abs=0.02)
        and np.std(estimates) < 0.06
    )


def test_transitive_matches_and_borderline_pairs(
    spark, tmp_path, without_broadcast, stored_plans
):
    words = random_text("edge", 24).split()
    at_threshold = " ".join(words[:21])
    below_threshold = " ".join(words[4:])
    texts = [
        " ".join(words),
        at_threshold,
        below_threshold,
        "Two Words",
        "two\twords\n",
        "two words more",
    ]
    texts += ["É", "é", "", " ", None]
    assert_groups_are_exact(
        spark,
        tmp_path,
        make_near_duplicates(400) + [(-1 - n, text) for n, text in enumerate(texts)],
    )


def test_groups_are_exact_when_all_documents_share_one_lsh_bucket(
    spark, tmp_path, monkeypatch
):
    original_signed = near_dedup._signed
    monkeypatch.setattr(
        near_dedup,
        "_signed",
        lambda *args: original_signed(*args).withColumn("buckets", expr("array(0L)")),
    )
    assert_groups_are_exact(spark, tmp_path, make_near_duplicates(300))


def test_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (9, random_text("no id", 40), "en", "b"),
        (9, edge_case_rows()[-2][1] + " end", "en", "b"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    groups_df = find_near_duplicates(docs)
    assert groups_df.count() == len(rows) - 1
    duplicates_df = groups_df.filter("NOT kept OR n_rows > 1").select(
        "doc_id", "component_id", "n_rows"
    )
    assert_same_rows(duplicates_df, [(5, 5, 2), (9, None, 1), (9, 7, 1)])
    assert_same_rows(
        drop_near_duplicates(docs), {row for row in as_tuples(docs) if row[0] != 9}
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        statements.NEAR_DUPLICATE_GROUPS_SQL,
        data_dir,
    )
