"""Deterministic shuffling into equal-sized shards using a Feistel permutation of the row numbers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, to_json, xxhash64

from starplate.llm.documents import pack_row, unpack_row
from starplate.llm.numbering import assign_row_numbers
from starplate.llm.words import mixed
from starplate.session import target_task_count


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, invertible permutation of ``range(size)`` that needs no lookup table.

    The Feistel network operates on the smallest even number of bits that can represent ``size`` values.
    Out-of-range results are permuted again (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0
    layers: int = 8

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (``slot * n_shards + shard``) back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return mixed(
            mixed(np.array([self.seed % 2**64], np.uint64))
            + np.arange(1, self.layers + 1, dtype=np.uint64)
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers 0 to {self.size - 1} are permuted")
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mixed(right ^ key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add each row's ``row_number`` in the given order, and its ``shard`` and ``slot`` after shuffling.

    Shard sizes differ by at most one row, and slots are contiguous from 0 within each shard. The result depends
    only on the rows and the seed, not on file layout or partitioning.

    Null keys sort first, ties are broken by a hash of the whole row, and duplicate rows get separate slots.
    Existing ``row_number``, ``shard`` and ``slot`` columns are overwritten. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    row = col("row")
    row_hash = xxhash64(to_json(row))
    numbered, n_rows = assign_row_numbers(
        df.select(pack_row(df)), [*(row[name] for name in order_by), row_hash]
    )
    permutation = FeistelPermutation(n_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return unpack_row(
        numbered.withColumn("position", permute("row_number")),
        row_number=col("row_number"),
        shard=expr(f"int(position % {n_shards})"),
        slot=expr(f"position div {n_shards}"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    A large shard is written by several tasks. Reading its files in name order yields its rows in slot order.
    """
    partitioned_df = sharded_df.repartitionByRange(
        target_task_count(sharded_df.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
