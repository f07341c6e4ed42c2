"""Test that the permutation is bijective and that shards are balanced, contiguous and deterministic."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet
import pytest

from starplate.llm import queries
from starplate.llm.numbering import assign_row_numbers
from starplate.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    read_input_rows,
    with_clashing_columns,
)


def assert_balanced_and_contiguous(sharded_df, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert len(slots_by_shard) == n_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.inverse(positions).tolist()
        == list(range(size))
    )


def test_permutation_handles_huge_range_without_lookup_table():
    permutation = FeistelPermutation(10**18 + 7)
    indices = np.array([0, 1, 10**18 + 6])
    assert (
        permutation.inverse(permutation.forward(indices)).tolist() == indices.tolist()
    )


def test_permutation_is_uncorrelated_with_input_order_neighbours_and_other_seeds():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert all(
        abs(np.corrcoef(first, other)[0, 1]) < 0.03
        for other in (indices, np.roll(first, 1), second)
    )


def test_shard_and_slot_derive_from_row_number_regardless_of_partitioning(spark):
    df = spark.range(1003).selectExpr("id * 3 AS doc_id").repartition(7)
    positions = FeistelPermutation(1003, seed=5).forward(np.arange(1003)).tolist()
    expected = [
        (3 * index, index, position % 10, position // 10)
        for index, position in enumerate(positions)
    ]
    assert_same_rows(assign_shards(df, 10, seed=5), expected)


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark):
    numbered_df, count = assign_row_numbers(
        spark.range(8000).selectExpr("7 AS key"), ["key"]
    )
    assert_same_rows(
        numbered_df.select("row_number"), [(index,) for index in range(count)]
    )
    assert count == 8000 and len(numbered_df.inputFiles()) >= 8


def test_edge_case_rows_are_sharded_deterministically(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    sharded_df = assign_shards(docs, 4)
    assert_balanced_and_contiguous(sharded_df, 4)
    assert_same_rows(sharded_df, assign_shards(docs.repartition(3), 4))
    assert_same_rows(
        *(df.drop("row_number", "shard", "slot") for df in (sharded_df, docs))
    )
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(600).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pyarrow.parquet.read_table(file)["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(200))


def test_sample_documents_produce_expected_manifest(spark, small_data):
    manifest_df = queries.shuffled_shards(spark, small_data)
    assert_balanced_and_contiguous(manifest_df, 40)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_input_rows(small_data, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(manifest_df.drop("shard", "slot", "row_number"), expected)
