"""Deterministic surrogate keys that any executor can compute from row values alone."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starplate.functions.sql import literal, quoted

_BITS_PER_MASK = 63
_DIGEST_BYTES = 32


def hash_key(
    parts: Sequence[str], separator: str = "||", null_as: str | None = None
) -> Column:
    """Return the lowercase hex SHA-256 of ``parts`` concatenated with ``separator``.

    A null part makes the key null unless ``null_as`` provides a placeholder. Parts are cast to string
    first, so a licence gets the same key whether it was read as a number or a string.
    """
    string_parts = [f"CAST({part} AS STRING)" for part in parts]
    if null_as is not None:
        string_parts = [
            f"coalesce({part}, {literal(null_as)})" for part in string_parts
        ]
    concat_args = f", {literal(separator)}, ".join(string_parts)
    return expr(f"sha2(concat({concat_args}), 256)")


def pack_key(column: str) -> Column:
    """Encode a string key as binary, halving the size of a ``hash_key``.

    Other strings are padded beyond the digest length so they cannot collide with a packed hash.
    """
    key = quoted(column)
    digest_pattern = literal(rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z")
    return expr(
        f"if({key} RLIKE {digest_pattern}, unhex({key}), binary(concat(space({_DIGEST_BYTES + 1}), {key})))"
    )


def unpack_key(column: str) -> Column:
    """Decode the output of ``pack_key`` back to the original string."""
    key = quoted(column)
    return expr(
        f"if(length({key}) = {_DIGEST_BYTES}, lower(hex({key})), string(substr({key}, {_DIGEST_BYTES + 2})))"
    )


def date_key(date_col: str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a compact fingerprint of ``columns`` with the same equality semantics as ``distinct``.

    It contains two independent 64-bit hashes. With 128 bits, the probability of any collision among
    a trillion distinct rows is about one in 10^14. Spark's hash skips nulls, so bitmasks record
    which columns are null.
    """
    names = [quoted(column) for column in columns]
    null_masks = (
        " + ".join(
            f"if({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(group)
        )
        for group in batched(names, _BITS_PER_MASK)
    )
    forward_cols = ", ".join(names)
    reversed_cols = ", ".join(reversed(names))
    return expr(
        f"struct(xxhash64(1, {forward_cols}), xxhash64(2, {reversed_cols}), {', '.join(null_masks)})"
    )
