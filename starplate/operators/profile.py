"""Exact column profiling and distribution drift metrics for a whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)

from starplate.functions.sql import exprs, literal, quoted
from starplate.operators.joins import skew_join
from starplate.session import materialize

# Longer values are shuffled as their 64-character hex digest, which cannot collide with an unhashed value.
_MAX_VALUE_LENGTH = 63


def column_profile(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts per column, plus blank count and maximum length for string columns.

    The table is scanned once and unpivoted. Counts are partially aggregated before the shuffle, so a frequent
    value costs one row per task. A separate distinct count per column would replicate every row once per column.
    """
    value_exprs = ", ".join(_comparable_text(field) for field in df.schema)
    unpivoted = df.selectExpr(
        f"posexplode(array({value_exprs})) AS (position, value)"
    ).selectExpr(
        "position",
        f"if(octet_length(value) > {_MAX_VALUE_LENGTH}, sha2(value, 256), value) AS value",
        "length(value) AS length",
        "trim(value) = '' AS blank",
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    column_stats = value_counts.groupBy("position").agg(
        *exprs(
            "sum(count) AS all_rows",
            "sum(count) FILTER (WHERE value IS NULL) AS nulls",
            "count(value) AS distinct_values",
            "sum(count) FILTER (WHERE blank) AS blanks",
            "max(length) AS longest",
        )
    )
    metadata_values = ", ".join(
        f"({position}, {literal(field.name)}, {isinstance(field.dataType, StringType)})"
        for position, field in enumerate(df.schema)
    )
    column_metadata = df.sparkSession.sql(
        f"VALUES {metadata_values} AS columns(position, column_name, is_text)"
    )
    return column_metadata.join(column_stats, "position", "left").selectExpr(
        "column_name",
        "coalesce(all_rows, 0) AS row_count",
        "coalesce(nulls, 0) AS null_count",
        "coalesce(distinct_values, 0) AS distinct_count",
        "CASE WHEN is_text THEN coalesce(blanks, 0) END AS blank_count",
        "CASE WHEN is_text THEN longest END AS max_length",
    )


def value_drift(df: DataFrame, columns: Sequence[str], period_column: str) -> DataFrame:
    """Compare each column's value distribution with the previous period's. ``period_column`` must hold integers.

    ``shift`` is the total variation distance: the fraction of rows that would have to change to restore the
    previous distribution. Null counts as a value. Drift metrics are null if the immediately prior period is missing.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {_comparable_text(df.schema[name])}" for name in columns
    )
    unpivoted = df.selectExpr(
        period_column, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )
    value_counts = materialize(unpivoted.groupBy(*unpivoted.columns).count())

    previous_period_frame = (
        f"ORDER BY {period_column} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    totals = value_counts.groupBy("column_name", period_column).agg(
        *exprs("sum(count) AS row_count", "count(*) AS value_count")
    )
    totals = totals.selectExpr(
        "*",
        f"max(row_count) OVER (PARTITION BY column_name {previous_period_frame}) AS rows_before",
        f"max(value_count) OVER (PARTITION BY column_name {previous_period_frame}) AS values_before",
    )
    lagged_counts = value_counts.selectExpr(
        "*",
        f"max(count) OVER (PARTITION BY column_name, value {previous_period_frame}) AS count_before",
    )
    # Scale proportions to a common denominator so the terms are whole numbers and their sum is order-independent.
    overlap = "least(double(count) * rows_before, double(coalesce(count_before, 0)) * row_count)"
    drift = (
        skew_join(lagged_counts, totals, ["column_name", period_column])
        .groupBy(*totals.columns)
        .agg(
            *exprs(
                "CASE WHEN rows_before IS NOT NULL THEN count_if(count_before IS NULL) END AS new_values",
                "values_before - count(count_before) AS lost_values",
                f"1 - sum({overlap}) / (double(row_count) * rows_before) AS shift",
            )
        )
    )
    return drift.drop("rows_before", "values_before")


def _comparable_text(field: StructField) -> str:
    """Return SQL that casts a column to string, keeping microseconds, ignoring time zone and treating -0.0 as 0.0."""
    value_expr = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        value_expr = f"unix_micros({value_expr})"
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        value_expr = f"{value_expr} + 0D"
    return f"CAST({value_expr} AS STRING)"
