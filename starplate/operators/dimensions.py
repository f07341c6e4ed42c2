"""Dimension builders. Each deduplicates first, so keys are computed once per member, not per source row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

from starplate.functions.keys import date_key
from starplate.functions.sql import exprs
from starplate.operators.cleanse import project
from starplate.session import fits_broadcast, materialize, target_task_count


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Return the distinct values of ``column``, optionally renamed to ``alias``."""
    return project(df, {column: alias or column}).distinct()


def hashed_dimension(
    df: DataFrame, key_name: str, key_expr: Column, attributes: Mapping[str, str]
) -> DataFrame:
    """Build a dimension with one row per distinct combination of attributes and a leading key column.

    ``attributes`` maps source columns to dimension columns. ``key_expr`` refers to the source columns
    and is unique only if it covers all of them.
    """
    members = df.selectExpr(*attributes).distinct()
    return project(
        members.withColumn(key_name, key_expr), {key_name: key_name, **attributes}
    )


def with_sequence_key(
    members: DataFrame, order_by: Sequence[str], key_name: str
) -> DataFrame:
    """Prepend a gapless surrogate key, starting at 1, to distinct dimension members.

    A small dimension is numbered in a single window. A large one is range-partitioned, and each partition
    is numbered in parallel and offset by the row count of the preceding partitions.
    """
    if not fits_broadcast(members):
        # Until the members are materialized, Spark estimates their size from the source row count.
        members = materialize(members)
    if fits_broadcast(members):
        return members.select(
            row_number().over(Window.orderBy(*order_by)).alias(key_name), "*"
        )

    partitioned = members.repartitionByRange(
        target_task_count(members.sparkSession), *order_by
    )
    partitioned = materialize(partitioned.withColumn("range_id", spark_partition_id()))
    partition_sizes = partitioned.groupBy("range_id").count()
    offsets = partition_sizes.selectExpr(
        "range_id", "int(sum(count) OVER (ORDER BY range_id) - count) AS range_offset"
    )
    sequence_key = col("range_offset") + row_number().over(
        Window.partitionBy("range_id").orderBy(*order_by)
    )
    return partitioned.join(offsets, "range_id").select(
        sequence_key.alias(key_name), *members.columns
    )


def with_calendar_attributes(dates: DataFrame) -> DataFrame:
    """Add a date key and calendar attributes for ``full_date``. Uses the ISO week but the calendar year."""
    return dates.select(
        date_key("full_date").alias("date_key"),
        *exprs(
            "full_date",
            "year(full_date) AS year",
            "month(full_date) AS month",
            "date_format(full_date, 'MMMM') AS month_name",
            "quarter(full_date) AS quarter",
            "weekofyear(full_date) AS week_of_year",
            "day(full_date) AS day_of_month",
        ),
        *(name for name in dates.columns if name != "full_date"),
    )


def date_dimension(df: DataFrame, column: str) -> DataFrame:
    """Build a date dimension from the distinct dates in ``column``."""
    return with_calendar_attributes(
        df.selectExpr(f"CAST({column} AS DATE) AS full_date").distinct()
    )
