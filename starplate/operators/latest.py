"""Latest-record selection, new-row detection for incremental loads, and SCD Type 2 versioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starplate.functions.sql import literal, quoted


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key by descending ``order_by``, nulls last. Tied rows must be interchangeable.

    Spark applies the limit of one row per key within each task before the shuffle, so even a hot key
    sends only one row per task to its window partition.
    """
    return _filter_top_ranked("row_number()", df, keys, order_by)


def top_rows_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all rows tied for the highest ``order_by`` value per key.

    As in ``top_row_per_key``, most lower-ranked rows are dropped before the shuffle. A key's tied rows
    are all shuffled to one task, so aggregate them first.
    """
    return _filter_top_ranked("rank()", df, keys, order_by)


def _filter_top_ranked(
    rank_function: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    order_clause = ", ".join(f"{quoted(name)} DESC" for name in order_by)
    rank_expr = f"{rank_function} OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_clause})"
    return (
        df.selectExpr("*", f"{rank_expr} AS place_in_key")
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )


def find_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    loaded_at: str,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return deduplicated ``incoming`` rows that are not in ``existing``, comparing ``keys`` or else all columns.

    Matching rows must have the same ``loaded_at`` timestamp. Only existing rows within the incoming
    timestamp range are compared. A fresh load has none, so the join is skipped.
    """
    min_micros, max_micros = incoming.selectExpr(
        f"unix_micros(min({loaded_at}))", f"unix_micros(max({loaded_at}))"
    ).first()
    load_range = f"timestamp_micros({literal(min_micros)}) AND timestamp_micros({literal(max_micros)})"
    existing_in_range = existing.filter(f"{loaded_at} BETWEEN {load_range}")
    if existing_in_range.isEmpty():
        return incoming.distinct()
    if keys is None:
        return incoming.distinct().subtract(existing_in_range)
    return incoming.dropDuplicates(list(keys)).join(
        existing_in_range, list(keys), "left_anti"
    )


def build_scd2_versions(
    daily_snapshots: DataFrame, key: str, date_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Build a Type 2 slowly changing dimension with one row per key and period of unchanged attributes.

    ``daily_snapshots`` must have at most one row per key and date, so the number of dates bounds each window.
    """
    window = f"OVER (PARTITION BY {key} ORDER BY {date_column})"
    attribute_struct = f"struct({', '.join(attributes)})"
    changes = daily_snapshots.selectExpr(
        "*", f"{attribute_struct} <=> lag({attribute_struct}) {window} AS unchanged"
    ).filter("NOT unchanged")
    versions = changes.selectExpr(
        key,
        f"row_number() {window} AS version",
        *attributes,
        f"{date_column} AS valid_from",
        f"lead({date_column}) {window} AS valid_to",
    )
    return versions.selectExpr("*", "valid_to IS NULL AS is_current")
