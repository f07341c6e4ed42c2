"""Shingle sets and their one-permutation MinHash bands, for many texts at once, inside a task."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starplate.llm.words import (
    mixed,
    row_offsets,
    split_words,
    window_hashes,
    word_hashes,
)

_MAX_ROWS_PER_BAND = 7
# Bands are as long as they can be while a pair at the threshold still shares each with this probability.
_BAND_MATCH_PROBABILITY = 0.2


def band_shape(similarity: float, miss_rate: float) -> tuple[int, int]:
    """The bands, and rows in each, for two sets of this similarity to share none with probability ``miss_rate``."""
    if similarity == 1:
        return 1, _MAX_ROWS_PER_BAND
    rows = max(
        1, min(int(math.log(_BAND_MATCH_PROBABILITY, similarity)), _MAX_ROWS_PER_BAND)
    )
    return math.ceil(math.log(miss_rate, 1 - similarity**rows)), rows


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, with A to Z lowered, as sorted hashes.

    A text with fewer words has them all as its one shingle, and a text without words has none.
    """
    words, rows = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    word_at = row_offsets(rows, len(texts))
    shingles, starts = window_hashes(hashes, rows, width)
    shingle_at = row_offsets(rows[starts], len(texts))

    sets = []
    for row in range(len(texts)):
        first, stop = word_at[row], word_at[row + 1]
        if 0 < stop - first < width:
            sets.append(
                window_hashes(hashes[first:stop], rows[first:stop], stop - first)[0]
            )
        else:
            ranked = np.sort(shingles[shingle_at[row] : shingle_at[row + 1]])
            sets.append(
                np.concatenate([ranked[:1], ranked[1:][ranked[1:] != ranked[:-1]]])
            )
    return sets


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One-permutation hashing with optimal densification (Shrivastava, 2017). An empty set gets zeros.

    Sets are sorted. The range of the one hash is cut into ``bins``, and each keeps its least value. An empty
    bin tries other bins in a random order of its own, the same for every set, and copies the first that had a value.
    """
    # Row d has the turn of bin d in every bin's order, above d itself, so a minimum over rows makes all tries at once.
    turns = mixed(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(bins, bins)
    np.fill_diagonal(turns, 0)
    turns = (
        turns.argsort(axis=0).argsort(axis=0) * bins + np.arange(bins)[:, None]
    ).astype(np.int32)

    table = np.zeros((len(sets), bins), np.uint64)
    least = np.zeros(bins, np.uint64)
    for row, values in enumerate(sets):
        if len(values):
            places = ((values >> np.uint64(32)).astype(np.int64) * bins) >> 32
            first = np.concatenate([[True], places[1:] != places[:-1]])
            least[places[first]] = values[first]
            table[row] = least[turns[places[first]].min(axis=0) % bins]
    return table


def band_buckets(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """For each set, a hash of each band of its signature and the band's number."""
    banded = signatures(sets, bands * rows).reshape(len(sets), bands, rows)
    buckets = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        buckets = mixed(buckets + banded[:, :, row])
    return buckets.view(np.int64)
