"""Deduplication and duplicate counting that avoid shuffling unique rows.

Both scan their input three times, so it should be a stored table or a cheap, deterministic view of one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starplate.functions.sql import quoted
from starplate.operators.reshape import COPIES, count_copies
from starplate.session import broadcasts_disabled, fits_broadcast

# Maximum number of 64-bit words in the bitmap of duplicate hashes, regardless of table size.
BITMAP_WORDS = 1 << 20


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Remove duplicate rows. The result is equivalent to ``rows.distinct()``."""
    if broadcasts_disabled(rows.sparkSession) or fits_broadcast(rows):
        return rows.distinct()
    unique_rows, possible_duplicates = _split_by_uniqueness(
        rows, list(map(quoted, rows.columns))
    )
    return unique_rows.union(possible_duplicates.distinct())


def count_occurrences(rows: DataFrame, name: str = COPIES) -> DataFrame:
    """Return each distinct row with its count in the column ``name``, weighted by ``copies`` if present."""
    columns = [quoted(column) for column in rows.columns if column != COPIES]
    if broadcasts_disabled(rows.sparkSession) or fits_broadcast(rows):
        return count_copies(rows, columns, name)
    unique_rows, possible_duplicates = _split_by_uniqueness(rows, columns)
    unique_rows = unique_rows.selectExpr(
        *columns, f"{COPIES if COPIES in rows.columns else '1L'} AS {name}"
    )
    return unique_rows.union(count_copies(possible_duplicates, columns, name))


def split_by_hash(
    rows: DataFrame, hash_expr: str, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose hash is definitely not in ``hashes`` and those whose hash may be.

    ``hash_expr`` is a 64-bit SQL expression. Each of the ``hashes`` sets a bit in a broadcast bitmap, so ``rows``
    is not shuffled. As in a Bloom filter, bit collisions can cause false positives.
    """
    # The single-element explode stops Spark from inferring hash constraints for every combination of column aliases.
    hashed = rows.selectExpr("*", f"explode(array({hash_expr})) AS row_hash")
    word_index = f"pmod(shiftright(row_hash, 6), {BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(row_hash & 63))"
    hashes_by_word = hashes.toDF("row_hash").groupBy(
        expr(f"{word_index} AS bitmap_word")
    )
    bitmap = broadcast(hashes_by_word.agg(expr(f"bit_or({bit_mask}) AS bitmap_bits")))
    is_bit_set = expr(f"{word_index} = bitmap_word AND ({bit_mask} & bitmap_bits) != 0")
    return hashed.join(bitmap, is_bit_set, "anti").drop("row_hash"), hashed.join(
        bitmap, is_bit_set, "semi"
    ).drop("row_hash")


def _split_by_uniqueness(
    rows: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that are definitely unique on ``columns`` and possible duplicates.

    Only hashes are shuffled, and each duplicate hash sets a bit in a broadcast bitmap. False positives from hash or bit
    collisions are compared in full like real duplicates, so a saturated bitmap affects performance, not correctness.
    """
    hash_expr = f"xxhash64({', '.join(columns)})"
    duplicate_hashes = (
        rows.groupBy(expr(f"{hash_expr} AS row_hash")).count().filter("count > 1")
    )
    unique_rows, possible_duplicates = split_by_hash(
        rows, hash_expr, duplicate_hashes.select("row_hash")
    )
    # Add zero to normalize -0.0 to 0.0, as grouping does.
    normalized_floats = {
        name: expr(f"{quoted(name)} + {data_type}(0)")
        for name, data_type in rows.dtypes
        if data_type in ("float", "double")
    }
    return unique_rows.withColumns(normalized_floats), possible_duplicates
