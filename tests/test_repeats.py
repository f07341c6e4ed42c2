"""Tests that large-table optimizations return the same rows as the standard Spark operators."""

import pytest

from starplate.functions.keys import unpack_key
from starplate.operators import joins, repeats
from starplate.operators.cleanse import pack_keys
from tests.compare import assert_same_rows
from tests.rows import table


@pytest.mark.parametrize("words", [1, repeats.BITMAP_WORDS], ids=["crowded", "roomy"])
def test_deduplication_and_counts_are_exact_despite_hash_collisions(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(repeats, "BITMAP_WORDS", words)
    hash_collisions = [("x", None, 1.0), (None, "x", 1.0)]
    signed_zeros = [("z", "", 0.0), ("z", "", -0.0), ("alone", "", -0.0)]
    duplicates = [(None, None, None), ("n", "", float("nan"))] * 3
    unique_rows = [(str(i), "", 2.0) for i in range(200)]
    df = table(
        spark,
        hash_collisions + signed_zeros + duplicates + unique_rows,
        a="string",
        b="string",
        c="double",
    )

    def collect_sorted_reprs(result_df) -> list[str]:
        return sorted(repr(tuple(row)) for row in result_df.collect())

    assert collect_sorted_reprs(repeats.deduplicate_rows(df)) == collect_sorted_reprs(
        df.distinct()
    )
    assert collect_sorted_reprs(repeats.count_occurrences(df)) == collect_sorted_reprs(
        df.groupBy(*df.columns).count()
    )


def test_pack_keys_shrinks_hex_keys_losslessly(spark):
    keys = [
        (key,)
        for key in (
            "ab" * 32,
            "AB" * 32,
            "ab" * 32 + "\n",
            "20" * 32,
            " " * 32,
            "",
            "é",
            None,
        )
    ]
    packed_df = pack_keys(table(spark, keys, key="string"), "key")
    assert packed_df.filter("length(key) = 32").count() == 2
    assert [tuple(row) for row in packed_df.select(unpack_key("key")).collect()] == keys


def test_long_tail_join_preserves_infrequent_keys(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "HEAD_KEYS", 2)
    left_df = spark.range(100).selectExpr(
        "id", "nullif(if(id < 60, id % 5, id), 4) AS key"
    )
    right_df = spark.range(180).selectExpr(
        "nullif(id DIV 2, 3) AS key", "id AS partner"
    )
    assert_same_rows(
        joins.long_tail_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_dictionary_encoded_join_preserves_frequent_rare_long_and_null_strings(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "HEAD_KEYS", 4)
    frequent = [
        ("x", None),
        (None, "x"),
        (None, None),
        ("", ""),
        ("y" * (joins.DICTIONARY_ENCODING_BYTES + 1), ""),
    ] * 3
    rare = [(str(i // 2), "z") for i in range(9)]
    rows = [(i % 7 or None, *texts) for i, texts in enumerate(frequent + rare)]
    left_df = table(spark, rows, key="bigint", a="string", b="string")
    right_df = spark.range(12).selectExpr("id DIV 2 AS key", "id AS partner")
    assert_same_rows(
        joins.dictionary_encoded_join(left_df, right_df, ["key"], ["a", "b"]),
        left_df.join(right_df, "key"),
    )
