"""Running Karp-Rabin greedy string tiling (Wise, 1993) for a pair of token sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

_MODULUS, _BASE = (1 << 61) - 1, 1_000_003


def greedy_tiles(
    item: Sequence[int], text: Sequence[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping tiles as ``(start in item, start in text, length)``, longest first.

    Each tile is the longest remaining common run of unmarked tokens, with ties broken by earliest position in the
    item and then in the text. Runs are found with rolling hashes, halving the search length down to ``min_match``.
    """
    item_unmarked = bytearray([True] * len(item))
    text_unmarked = bytearray([True] * len(text))
    tiles = []
    search_length = max(min(len(item), len(text)), min_match)

    def is_match(i: int, t: int) -> bool:
        return (
            0 <= i < len(item)
            and 0 <= t < len(text)
            and item_unmarked[i]
            and text_unmarked[t]
            and item[i] == text[t]
        )

    while True:
        # Group starts by preceding token: either all of them extend an earlier match or none do, so one check suffices.
        starts_by_hash = defaultdict(lambda: defaultdict(list))
        for i, hash_value in _rolling_hashes(item, item_unmarked, search_length):
            starts_by_hash[hash_value][
                item[i - 1] if i and item_unmarked[i - 1] else None
            ].append(i)
        matches = []
        for t, hash_value in (
            _rolling_hashes(text, text_unmarked, search_length)
            if starts_by_hash
            else ()
        ):
            if hash_value not in starts_by_hash:
                continue
            for i in (
                i
                for starts in starts_by_hash[hash_value].values()
                if not is_match(starts[0] - 1, t - 1)
                for i in starts
            ):
                length = search_length
                while is_match(i + length, t + length):
                    length += 1
                heapq.heappush(matches, (-length, i, t))

        n_unmarked = sum(item_unmarked)
        while matches and n_unmarked >= search_length:
            neg_length, i, t = heapq.heappop(matches)
            if item_unmarked.count(True, i, i - neg_length) < search_length:
                continue
            # Hash matches are only verified token by token here. Fragments left by earlier tiles are requeued.
            for matched, run in groupby(
                range(-neg_length), lambda offset: is_match(i + offset, t + offset)
            ):
                offsets = list(run)
                if matched and len(offsets) == -neg_length:
                    item_unmarked[i : i - neg_length] = text_unmarked[
                        t : t - neg_length
                    ] = [False] * -neg_length
                    tiles.append((i, t, -neg_length))
                    n_unmarked += neg_length
                elif matched and len(offsets) >= search_length:
                    heapq.heappush(
                        matches, (-len(offsets), i + offsets[0], t + offsets[0])
                    )
        if search_length == min_match or n_unmarked < min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _rolling_hashes(
    tokens: Sequence[int], unmarked: Sequence[bool], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of every window of ``width`` consecutive unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    hash_value = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if not unmarked[index]:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * _BASE
            + token
            - (tokens[index - width] * outgoing_weight if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield index - width + 1, hash_value
