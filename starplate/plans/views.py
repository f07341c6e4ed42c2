"""Base views over a data directory for reports and models. No tables are written.

On a warehouse, views read the stored silver and gold tables if they are up to date, and fall back to bronze otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from starplate.plans import chicago, conformed, current, dallas
from starplate.plans.star import StarSchema
from starplate.session import materialize
from starplate.sources.warehouse import Warehouse


def read_chicago_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Chicago silver rows, which may include duplicates."""
    return _read_valid_rows(spark, data_dir, chicago.STAR)


def read_dallas_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Dallas silver rows, which may include duplicates."""
    return _read_valid_rows(spark, data_dir, dallas.STAR)


def read_chicago_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each Chicago inspection, without its violations."""
    return current.get_latest_chicago_visits(read_chicago_rows(spark, data_dir))


def chicago_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each Chicago inspection, with its violations."""
    return current.chicago_inspections(read_chicago_rows(spark, data_dir))


def dallas_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each Dallas inspection."""
    return current.dallas_inspections(read_dallas_rows(spark, data_dir))


def read_all_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each inspection in either city."""
    return conformed.inspections(
        chicago_inspections(spark, data_dir), dallas_inspections(spark, data_dir)
    )


def build_fact_and_dimensions(
    spark: SparkSession, data_dir: str, star: StarSchema
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a star schema's fact table, date dimension and inspection type dimension.

    Only suitable for reports that are unaffected by the number of duplicate fact rows.
    """
    warehouse = Warehouse(spark, data_dir)
    tables = (
        star.fact_table,
        star.dimension_table("date"),
        star.dimension_table("inspection_type"),
    )
    if all(warehouse.is_current(table, star.bronze_table) for table in tables):
        return tuple(map(warehouse.read, tables))

    rows = _read_valid_rows(spark, data_dir, star)
    dimension_values = materialize(
        rows.select("inspection_date", "inspection_type").distinct()
    )
    dates = star.dimensions["date"](dimension_values)
    types = star.dimensions["inspection_type"](dimension_values)
    restaurants = star.dimensions["restaurant"](rows).select(
        "restaurant_key", *star.restaurant_lookup.values()
    )
    return star.fact(rows, restaurants.distinct(), dates, types), dates, types


def _read_valid_rows(spark: SparkSession, data_dir: str, star: StarSchema) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.is_current(star.silver_table, star.bronze_table):
        return warehouse.read(star.silver_table)
    return star.valid_rows(star.feed.inspections(spark, data_dir))
