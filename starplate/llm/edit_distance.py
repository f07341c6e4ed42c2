"""SQL expressions for bounded edit distance over Unicode code points."""

from starplate.llm.expressions import let

# The band of 2 * max_edits + 1 diagonals plus a carry bit must fit in a signed 64-bit word.
MAX_EDIT_LIMIT = 30


def banded_distance(first: str, second: str, max_edits: int) -> str:
    """Build SQL for the Levenshtein distance between two strings, capped at ``max_edits + 1``.

    The common prefix and suffix do not affect the distance, so they are found by binary search and stripped.
    The rest uses Myers' bit-parallel recurrence on a diagonal band (Hyyrö, 2003), with one word operation
    per step regardless of string length.
    """
    if not 0 <= max_edits <= MAX_EDIT_LIMIT:
        raise ValueError(f"The limit must be from 0 to {MAX_EDIT_LIMIT}")
    distance = let(
        _scan_band(max_edits),
        shorter=f"least(length({first}), length({second}))",
        same_start=common_affix_length("left", first, second, "shorter"),
        same_end=common_affix_length("right", first, second, "shorter - same_start"),
        down=_middle_characters(first),
        across=_middle_characters(second),
    )
    return f"if(abs(length({first}) - length({second})) > {max_edits}, {max_edits + 1}, {distance})"


def edit_sketch(text: str) -> str:
    """Build SQL for two 64-bit parity sketches: each character flips a bit in the first, each bigram in the second."""

    def parity_sql(hash_expr: str) -> str:
        bits = f"transform(letters, (letter, n) -> shiftleft(1L, {hash_expr}))"
        return f"aggregate({bits}, 0L, (sketch, bit) -> sketch ^ bit)"

    sketch = f"struct({parity_sql('ascii(letter)')} AS singles, {parity_sql('hash(letter, get(letters, n + 1))')} AS pairs)"
    return let(sketch, letters=f"array_remove(split({text}, ''), '')")


def passes_sketch_filter(first: str, second: str, max_edits: int) -> str:
    """Build a predicate on two sketches that is false only if their strings are more than ``max_edits`` edits apart.

    A single edit changes at most two characters and four bigrams.
    """
    max_flips = {"pairs": 4 * max_edits, "singles": 2 * max_edits}
    return " AND ".join(
        f"bit_count({first}.{field} ^ {second}.{field}) <= {limit}"
        for field, limit in max_flips.items()
    )


def common_affix_length(side: str, first: str, second: str, max_length: str) -> str:
    """Build SQL for the length of the common prefix (``left``) or suffix (``right``), capped at ``max_length``."""
    next_length = "(known + shiftleft(1, power))"
    is_match = f"{next_length} <= {max_length} AND {side}({first}, {next_length}) = {side}({second}, {next_length})"
    return f"aggregate(sequence(int(log2({max_length} + 1)), 0, -1), 0, (known, power) -> if({is_match}, {next_length}, known))"


def _middle_characters(text: str) -> str:
    return f"array_remove(split(substring({text}, same_start + 1, length({text}) - same_start - same_end), ''), '')"


def _scan_band(max_edits: int) -> str:
    """Build SQL for the bit-parallel scan over the diagonal band of the edit distance matrix.

    Bit t of column j represents row ``j - max_edits + t``. The score tracks the diagonal ending in the final cell.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    padding_mask = (1 << max_edits) - 1
    next_state = let(
        f"""named_struct(
            'rises', (level & state.rises | ~(shiftright(level, 1) | grows)) & {band_mask}L,
            'falls', shiftright(level, 1) & grows,
            'score', state.score + 1 - getbit(level, {max_edits} + size(down) - size(across)),
            'column', state.column + 1)""",
        equal=" | ".join(
            f"if(get(down, state.column + {bit - max_edits}) = letter, {1 << bit}L, 0L)"
            for bit in range(2 * max_edits + 1)
        ),
        level=f"((((equal & state.rises) + state.rises) ^ state.rises) | equal | state.falls) & {band_mask}L",
        grows="state.falls | ~(level | state.rises)",
    )
    initial_state = f"""named_struct(
        'rises', {band_mask - padding_mask}L, 'falls', {padding_mask}L,
        'score', abs(size(down) - size(across)), 'column', 0)"""
    return f"aggregate(across, {initial_state}, (state, letter) -> if(state.score > {max_edits}, state, {next_state})).score"
