"""Pack documents into training sequences using hierarchical best-fit bin packing."""

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from starplate.llm.documents import pack_row, unpack_row
from starplate.llm.encoders import broadcast_encoder
from starplate.llm.numbering import assign_row_numbers
from starplate.llm.words import slices
from starplate.llm.working import stored, working_tables
from starplate.session import target_task_count


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs``, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    The first piece holds the remainder, so the end of a document always has a full context. Each piece has
    ``doc_id``, its index ``piece``, its ``start`` offset in the document, its ``length``, the CRC-32 of its token IDs
    as little-endian 32-bit integers and, if ``with_ids`` is set, the token ``ids``.

    A null or empty text yields one piece containing only the EOS token. Every row is processed, including
    duplicates and rows with a null ID.
    """
    encoder_factory = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_factory()
        eos = np.array([eos_id], "<u4")
        for batch in slices(batches):
            pieces = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                ids = np.concatenate([encoder.ids(text or ""), eos], dtype="<u4")
                for piece_index, stop in enumerate(
                    range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                ):
                    start = max(stop - capacity, 0)
                    pieces.append((row_index, piece_index, start, ids[start:stop]))
            row_indices, piece_indices, starts, token_arrays = zip(*pieces)
            columns = {
                "doc_id": batch["doc_id"].take(list(row_indices)),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(map(len, token_arrays), pa.int64()),
                "ids_crc32": pa.array(map(zlib.crc32, token_arrays), pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(
                    [ids.astype(np.int32) for ids in token_arrays], pa.list_(pa.int32())
                )
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.995,
    group_size: int = 100_000,
) -> DataFrame:
    """Pack pieces into sequences of at most ``capacity`` tokens, adding ``sequence_id`` and a contiguous ``offset``.

    Pieces are assigned round-robin to groups of at most ``group_size``, and each group is packed with best-fit
    decreasing. Bins whose fill ratio reaches ``fill_threshold`` are final. The rest become the items of the next
    level, which has fewer groups, until one group remains. Only bins with room for the smallest other bin advance,
    and packing stops early if a level does not reduce the group count, so no task holds more than one group at a time.

    The result depends only on the pieces, not on partitioning. Duplicate pieces are packed separately, and existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty result.
    """
    row, spark = col("row"), pieces.sparkSession
    with working_tables(spark) as store:
        sort_keys = [
            row[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")
        ]
        pieces, n_items = assign_row_numbers(
            pieces.select(pack_row(pieces)), sort_keys, store
        )
        items = pieces.select(
            "row_number", col("row_number").alias("item"), row["length"].alias("length")
        )

        levels = []
        while True:
            n_groups = max(1, -(-n_items // group_size))
            levels.append(store(_packed_in_groups(items, n_groups, capacity)))
            if n_groups == 1:
                break
            open_bins = levels[-1].filter(
                f"item = bin AND filled < {fill_threshold * capacity}"
            )
            open_bins = open_bins.filter(
                col("filled") + open_bins.agg(F.min("filled")).scalar() <= capacity
            )
            items, n_items = assign_row_numbers(
                open_bins.selectExpr("item", "filled AS length"),
                ["length", "item"],
                store,
            )
            if n_items < 2 or (
                len(levels) > 1 and n_items > (n_groups - 1) * group_size
            ):
                break

        assignments = levels.pop()
        for child_level in reversed(levels):
            parent_bins = assignments.selectExpr(
                "item AS bin", "bin AS outer_bin", "offset AS shift"
            )
            assignments = child_level.join(parent_bins, "bin", "left").selectExpr(
                "item",
                "coalesce(outer_bin, bin) AS bin",
                "offset + coalesce(shift, 0) AS offset",
            )
        packed_pieces = pieces.join(assignments, col("row_number") == col("item"))
        return stored(
            unpack_row(packed_pieces, sequence_id=col("bin"), offset=col("offset"))
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Run ``split_into_pieces`` followed by ``pack_pieces``. Each text is tokenized once."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer, capacity, eos_id, with_ids), capacity
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build each sequence's token ``ids``, along with its pieces' ``doc_ids`` and ``offsets`` for attention masks.

    Requires pieces created with ``with_ids=True``.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that has room for it.

    Returns each item's bin, identified by the index of the bin's first item, and its offset within that bin.
    """
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    bins, offsets = [], []
    for index, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into a sequence of {capacity}"
            )
        best_index = bisect_left(free_capacities, length)
        if best_index == len(free_capacities):
            bin_id, free_capacity = index, capacity
        else:
            free_capacity = free_capacities[best_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_index]
        bins.append(bin_id)
        offsets.append(capacity - free_capacity)
        if remaining := free_capacity - length:
            if not bins_by_free_capacity[remaining]:
                insort(free_capacities, remaining)
            bins_by_free_capacity[remaining].append(bin_id)
    return bins, offsets


def _packed_in_groups(items: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Assign items to groups round-robin and pack each group with best-fit decreasing.

    Returns each ``item`` with its ``bin`` (the ID of the bin's first item), its ``offset`` and the bin's total
    length, ``filled``.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit(lengths.tolist(), capacity)
        bin_loads = np.bincount(bins, weights=lengths).astype(np.int64)
        return pa.table(
            {
                "item": item_ids,
                "bin": item_ids[bins],
                "offset": offsets,
                "filled": bin_loads[bins],
            }
        )

    grouped_items = items.select(
        "item", "length", (col("row_number") % groups).cast("int").alias("group")
    )
    grouped_items = grouped_items.repartitionById(
        min(groups, target_task_count(items.sparkSession)), "group"
    )
    return grouped_items.groupBy("group").applyInArrow(
        pack_group, "item long, bin long, offset long, filled long"
    )
