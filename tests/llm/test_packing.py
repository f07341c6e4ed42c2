"""Test that packing includes every token once, respects capacity and uses a near-minimal number of sequences."""

import math
import random
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starplate.llm import packing, queries
from starplate.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_pieces,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    random_text,
    read_input_rows,
    with_clashing_columns,
)
from tests.rows import table


def reference_pieces(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = [*reference_token_ids(text), 0]
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, index, start, stop - start, zlib.crc32(
                struct.pack(f"<{stop - start}I", *ids[start:stop])
            )


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, 0, length, 0) for doc_id, length in enumerate(lengths)]
    return table(
        spark,
        rows,
        doc_id="bigint",
        piece="int",
        start="bigint",
        length="bigint",
        ids_crc32="bigint",
    )


def validate_and_count_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_selects_fullest_bin_with_enough_capacity(lengths):
    loads = defaultdict(int)
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20)):
        assert (
            offset
            == loads[bin_id]
            == max(load for load in loads.values() if load + length <= 20)
        )
        loads[bin_id] += length


def test_underfilled_bins_are_merged_hierarchically(
    spark, without_broadcast, stored_plans
):
    rng = random.Random(3)
    lengths = [rng.randint(1, 6) for _ in range(600)]
    packed_df = pack_pieces(make_pieces_df(spark, lengths), capacity=500, group_size=10)
    assert_same_rows(packed_df.select("doc_id", "length"), enumerate(lengths))
    assert (
        validate_and_count_sequences(packed_df, 500)
        <= math.ceil(sum(lengths) / 500) + 1
    )


def test_group_size_stays_bounded_when_bins_cannot_merge(spark, monkeypatch):
    original_pack = packing._packed_in_groups
    group_sizes = []

    def pack_spy(items_df, n_groups, capacity):
        group_sizes.append(math.ceil(items_df.count() / n_groups))
        return original_pack(items_df, n_groups, capacity)

    monkeypatch.setattr(packing, "_packed_in_groups", pack_spy)
    assert (
        validate_and_count_sequences(
            pack_pieces(make_pieces_df(spark, [60] * 200), capacity=100, group_size=20),
            100,
        )
        == 200
    )
    assert max(group_sizes) <= 20


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, random.Random(4).choices(range(1, 101), k=500))
    assert_same_rows(
        *(
            pack_pieces(df, 100, group_size=100)
            for df in (pieces_df, pieces_df.repartition(5))
        )
    )


def test_rejects_oversized_piece(spark):
    with pytest.raises(Exception, match="cannot go into a sequence"):
        pack_pieces(make_pieces_df(spark, [101]), capacity=100)


def test_documents_round_trip_through_assembled_sequences(spark):
    texts = [random_text(seed, seed * 3) for seed in range(30)] + [
        " a" * size for size in (62, 63, 64, 127)
    ]
    packed_df = pack_documents(
        documents(spark, enumerate(texts)),
        queries.TOKENIZER,
        capacity=64,
        with_ids=True,
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    reconstructed = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert reconstructed == {
        doc_id: [*reference_token_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert_same_rows(
        packed_df.drop("ids", "sequence_id", "offset"),
        reference_pieces(enumerate(texts), 64),
    )


def test_edge_case_rows(spark):
    packed_df = pack_documents(
        with_clashing_columns(documents(spark, edge_case_rows())), queries.TOKENIZER
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        reference_pieces(edge_case_rows(), 2048),
    )
    validate_and_count_sequences(packed_df, 2048)


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), queries.TOKENIZER).collect() == []


def test_sample_documents_pack_near_optimally(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = list(
        reference_pieces(read_input_rows(data_dir, "documents", "doc_id", "text"), 2048)
    )
    packed_df = queries.packed_sequences(spark, data_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.01 * sum(piece[3] for piece in expected) / 2048
    )
