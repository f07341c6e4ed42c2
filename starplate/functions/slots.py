"""Row-wise aggregations over the numbered slot columns of a wide table."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starplate.functions.sql import literal


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns``, including empty strings and duplicates."""
    return expr(" + ".join(f"int({column} IS NOT NULL)" for column in columns))


def any_matches(columns: Sequence[str], keywords: Sequence[str]) -> Column:
    """Check whether any column contains a keyword, ignoring case. Return null if none does and a column is null.

    A substring search over the concatenated columns is five times faster than a regex per column.
    """
    text = rf"lower(concat_ws('\n', {', '.join(columns)}))"
    has_match = " OR ".join(
        f"contains({text}, {literal(keyword.lower())})" for keyword in keywords
    )
    all_non_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return expr(f"CASE WHEN {has_match} THEN true WHEN {all_non_null} THEN false END")
