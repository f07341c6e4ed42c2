"""Select and rename columns, and filter and deduplicate rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starplate.functions.keys import pack_key, row_fingerprint
from starplate.functions.sql import quoted

FINGERPRINT = "row_fingerprint"


def project(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select and rename columns, in order, using ``{old name: new name}``. Names may contain any character."""
    return df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in column_map.items())
    )


def coalesce_cleaned(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """For each ``{raw: cleaned}`` pair, overwrite raw values with non-null cleaned ones and drop the cleaned column."""
    coalesced = {
        raw: expr(f"coalesce({quoted(cleaned)}, {quoted(raw)})")
        for raw, cleaned in column_map.items()
    }
    return df.withColumns(coalesced).drop(*column_map.values())


def reject_when(df: DataFrame, condition: str) -> DataFrame:
    """Drop rows where ``condition`` is true or null."""
    return df.filter(f"NOT ({condition})")


def pack_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Compact the string columns in ``keys`` to reduce shuffle size. Distinct values remain distinct."""
    return df.withColumns(
        {
            name: pack_key(name)
            for name, dtype in df.dtypes
            if name in keys and dtype == "string"
        }
    )


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a hash of all current columns, which ``distinct_rows`` later uses for deduplication."""
    return df.withColumn(FINGERPRINT, row_fingerprint(df.columns))


def distinct_rows(fingerprinted_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by fingerprint and select ``columns``, equivalent to ``distinct().select(...)`` on the original rows.

    Only those columns and the fingerprint are shuffled, rather than every long text column in the row.
    """
    return (
        fingerprinted_df.selectExpr(FINGERPRINT, *columns).distinct().drop(FINGERPRINT)
    )
