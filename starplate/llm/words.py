"""Executor-side vectorised tokenisation and word hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Arrays derived from a slice are tens of times its size and are allocated outside the executor's heap.
SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``slice_bytes`` of ``text``, to bound task memory."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        byte_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
        starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the words, in order, with their row indices. Null texts yield no words."""
    words, row_indices = _flatten_nonempty(pc.ascii_split_whitespace(texts))
    return words.dictionary_encode(), row_indices


def split_tokens(
    texts: pa.Array, separator_pattern: str
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split like ``split_words``, then NFKD-normalise, lowercase and split again on ``separator_pattern``.

    The expensive steps run only once per distinct word.
    """
    words, row_indices = split_words(texts)
    vocab = pc.utf8_lower(pc.utf8_normalize(words.dictionary, "NFKD"))
    parts, word_ids = _flatten_nonempty(
        pc.split_pattern_regex(vocab, separator_pattern)
    )
    parts = parts.dictionary_encode()
    tokens_by_word = pa.LargeListArray.from_arrays(
        row_offsets(word_ids, len(vocab)), parts.indices
    ).take(words.indices)
    tokens = pa.DictionaryArray.from_arrays(tokens_by_word.flatten(), parts.dictionary)
    return tokens, row_indices[pc.list_parent_indices(tokens_by_word).to_numpy()]


def word_hashes(words: pa.DictionaryArray) -> np.ndarray:
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.indices.to_numpy()
    ]


def window_hashes(
    hashes: np.ndarray, row_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram of ``width`` words. N-grams never span rows."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        windows *= _ODD_MULTIPLIER
        windows += hashes[offset : offset + num_windows]
    starts = np.flatnonzero(
        row_indices[:num_windows] == row_indices[width - 1 : width - 1 + num_windows]
    )
    return mixed(windows[starts]), starts


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def row_offsets(row_indices: np.ndarray, num_rows: int) -> np.ndarray:
    """Return each row's start offset in the sorted ``row_indices``, followed by the last row's end offset."""
    return np.searchsorted(row_indices, np.arange(num_rows + 1))


def _flatten_nonempty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    values = lists.flatten()
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    return (
        values.filter(is_nonempty),
        pc.list_parent_indices(lists).to_numpy()[is_nonempty],
    )
