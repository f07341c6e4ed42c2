"""Benchmark contamination detection using greedy string tiling, which also matches reordered passages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from starplate.llm.documents import document_key, with_findings, exclude_documents
from starplate.llm.tiling import greedy_tiles
from starplate.llm.words import (
    row_offsets,
    slices,
    split_tokens,
    window_hashes,
    word_hashes,
)
from starplate.llm.working import Store, stored, working_tables
from starplate.operators.joins import skew_join

_SEPARATORS = r"[^\pL\pM\pN]+"
# Bloom filter size bounds in 64-bit words (1 to 64 MB). Saturation adds false positives but no false negatives.
_FILTER_WORDS = (1 << 17, 1 << 23)
# Offsets of the three bit indices within a seed hash. The low bits select the word.
_BLOOM_BIT_SHIFTS = (40, 46, 52)
_GAP_TOKEN = 0
_TILE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find (``document``, ``item_id``) pairs whose ``tiles`` cover at least ``min_coverage`` of the item's tokens.

    Tokens are lowercase runs of letters and digits. Chinese and Japanese have no spaces between words, so each
    Han character is a separate token. A tile is a shared run of at least ``min_match`` tokens, identified by
    token offsets. Tiles never overlap and may appear in any order.

    The corpus is scanned once and not shuffled. Every tile is a sequence of seeds (n-grams of ``min_match``
    tokens), so each document is reduced to the tokens whose seeds pass a Bloom filter of benchmark seeds. These
    excerpts are joined to the items on shared seeds, and each candidate pair is tiled. The benchmark can be any size.

    Null texts, and texts or items shorter than ``min_match`` tokens, never match. Duplicate rows in either
    table count once, ids may be null, and either table may be empty.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A match needs at least one token, and coverage lies over 0 and at most 1"
        )

    @arrow_udf("array<struct<item_start: long, doc_start: long, length: long>>")
    def compute_tiles(
        items: pa.Array, excerpts: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = (
            [field.values.to_numpy() for field in row]
            for row in zip(items, excerpts, positions)
        )
        return pa.array(
            [_tile_excerpt(*row, min_match) for row in rows], pa.list_(_TILE)
        )

    with working_tables(docs_df.sparkSession) as store:
        items_df = store(_prepare_benchmark_items(benchmark_df, min_match))
        excerpts_df = store(
            _extract_candidate_excerpts(
                docs_df, _build_bloom_filter(items_df), min_match
            ).dropDuplicates(["document"])
        )
        hits_df = excerpts_df.select(
            "document", explode(array_distinct("seeds")).alias("seed")
        )
        required_seeds_df = store(
            _select_required_seeds(items_df, hits_df, min_match, min_coverage, store)
        )
        pairs_df = (
            skew_join(hits_df, required_seeds_df, ["seed"])
            .select("document", "item")
            .distinct()
        )
        pairs_df = pairs_df.join(items_df.drop("seeds"), "item").join(
            excerpts_df.drop("seeds"), "document"
        )
        tiled_df = store(
            pairs_df.select(
                "document",
                "item_id",
                size("tokens").alias("size"),
                compute_tiles("tokens", "excerpt", "at").alias("tiles"),
            )
        )
        coverage = expr(
            "aggregate(tiles.length, 0L, (total, more) -> total + more) / size"
        )
        leaks_df = tiled_df.select(
            "document",
            "document.doc_id",
            "item_id",
            coverage.alias("coverage"),
            "tiles",
        )
        return stored(leaks_df.filter(col("coverage") >= min_coverage))


def flag_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, ``n_items`` and highest-coverage item for each row of ``docs_df``.

    Ties are broken by the lowest ``item_id``. Item, coverage and tiles are null for clean documents.
    """
    best_match = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles")).alias(
        "best"
    )
    findings_df = stored(
        leaks_df.groupBy("document").agg(count("*").alias("n_items"), best_match)
    )
    return with_findings(docs_df.select("doc_id", "text"), findings_df).selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.coverage",
        "best.tiles",
    )


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs_df`` whose document appears in ``leaks_df``."""
    return exclude_documents(docs_df, stored(leaks_df.select("document").distinct()))


def _tokenize_with_seeds(
    texts: pa.Array, min_match: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, their row indices, the seed hashes and the index of each seed's first token."""
    words, row_ids = split_tokens(
        pc.replace_substring_regex(texts, r"\p{Han}", r" \0 "), _SEPARATORS
    )
    tokens = word_hashes(words)
    seeds, starts = window_hashes(tokens, row_ids, min_match)
    return tokens.view(np.int64), row_ids, seeds.view(np.int64), starts


def _prepare_benchmark_items(benchmark_df: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate benchmark rows, compute their ``tokens`` and ``seeds``, and assign each a unique ``item`` key."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, row_ids, seeds, starts = _tokenize_with_seeds(
                batch["text"], min_match
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "tokens": pa.ListArray.from_arrays(
                        row_offsets(row_ids, len(batch)), tokens
                    ),
                    "seeds": pa.ListArray.from_arrays(
                        row_offsets(row_ids[starts], len(batch)), seeds
                    ),
                }
            )

    texts_df = benchmark_df.select("item_id", "text").distinct()
    items_df = texts_df.mapInArrow(
        tokenize,
        f"item_id {texts_df.dtypes[0][1]}, tokens array<long>, seeds array<long>",
    )
    return items_df.withColumn("item", monotonically_increasing_id())


def _build_bloom_filter(items_df: DataFrame) -> np.ndarray:
    """Build a size-bounded Bloom filter in which each benchmark seed sets three bits of a single word."""
    seeds_df = items_df.select(explode("seeds").alias("seed"))
    num_words = int(np.clip(1 << seeds_df.count().bit_length(), *_FILTER_WORDS))
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    word_masks = (
        seeds_df.groupBy(expr(f"seed & {num_words - 1} AS word"))
        .agg(expr(f"bit_or({mask}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter


def _extract_candidate_excerpts(
    docs_df: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return documents with ``seeds`` that pass the filter, the ``excerpt`` they cover and its offsets (``at``)."""
    broadcast_filter = docs_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_words = broadcast_filter.value
        for batch in slices(batches):
            tokens, row_ids, seeds, starts = _tokenize_with_seeds(
                batch["text"], min_match
            )
            for shift in _BLOOM_BIT_SHIFTS:
                is_hit = (
                    filter_words[seeds & (len(filter_words) - 1)]
                    >> ((seeds >> shift) & 63)
                ) & 1 == 1
                seeds, starts = seeds[is_hit], starts[is_hit]
            covered = np.unique(starts[:, None] + np.arange(min_match))
            offsets = row_offsets(row_ids[covered], len(batch))
            columns = {
                "document": batch["document"],
                "seeds": pa.ListArray.from_arrays(
                    row_offsets(row_ids[starts], len(batch)), seeds
                ),
                "excerpt": pa.ListArray.from_arrays(offsets, tokens[covered]),
                "at": pa.ListArray.from_arrays(
                    offsets,
                    covered - row_offsets(row_ids, len(batch))[row_ids[covered]],
                ),
            }
            yield pa.record_batch(columns).filter(np.diff(offsets) > 0)

    texts_df = docs_df.select(document_key(), "text")
    return texts_df.mapInArrow(
        extract_excerpts,
        f"document {texts_df.dtypes[0][1]}, seeds array<long>, excerpt array<long>, at array<long>",
    )


def _select_required_seeds(
    items_df: DataFrame,
    hits_df: DataFrame,
    min_match: int,
    min_coverage: float,
    store: Store,
) -> DataFrame:
    """Select seeds for each ``item`` such that any contaminated document must contain at least one.

    An item's most frequent seeds are pruned as long as they cannot reach ``min_coverage`` on their own.
    This loses no matches and prevents common phrases from causing a many-to-many join explosion.
    """

    @arrow_udf("array<long>")
    def prune_frequent_seeds(seed_lists: pa.Array, token_counts: pa.Array) -> pa.Array:
        required_seeds = []
        for seeds, num_tokens in zip(seed_lists.to_pylist(), token_counts.to_pylist()):
            covered: set[int] = set()
            required_seeds.append([])
            for seed in seeds:
                covered.update(range(seed["start"], seed["start"] + min_match))
                if len(covered) / num_tokens >= min_coverage:
                    required_seeds[-1].append(seed["seed"])
        return pa.array(required_seeds, pa.list_(pa.int64()))

    seeds_df = items_df.select(
        "item", size("tokens").alias("size"), posexplode("seeds").alias("start", "seed")
    )
    seeds_by_frequency = sort_array(
        collect_list(struct("count", "start", "seed")), asc=False
    ).alias("found")
    matched_df = (
        seeds_df.join(store(hits_df.groupBy("seed").count()), "seed")
        .groupBy("item", "size")
        .agg(seeds_by_frequency)
    )
    return matched_df.select(
        "item",
        explode(array_distinct(prune_frequent_seeds("found", "size"))).alias("seed"),
    )


def _tile_excerpt(
    item: np.ndarray, excerpt: np.ndarray, at: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an excerpt against an item, inserting a sentinel token at each gap so no tile spans omitted text."""
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    tokens, at = np.insert(excerpt, gaps, _GAP_TOKEN), np.insert(at, gaps, -1)
    return [
        (i, int(at[j]), length)
        for i, j, length in greedy_tiles(item.tolist(), tokens.tolist(), min_match)
    ]
