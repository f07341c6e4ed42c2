"""Reshaped, conformed and repaired views of the feeds."""

from pyspark.sql import DataFrame, SparkSession

from starplate.plans import chicago, conformed, current, dallas, repairs, views
from starplate.session import materialize
from starplate.sources.feeds import CHICAGO, DALLAS


def silver_chicago_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chicago silver rows, deduplicated across source files."""
    return chicago.deduplicate_across_files(CHICAGO.inspections(spark, data_dir))


def dim_chicago_violation_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Chicago violation code, with its latest description and a severity conflict flag."""
    return current.get_latest_chicago_violation_codes(
        views.read_chicago_rows(spark, data_dir)
    )


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conformed date dimension for both cities, with no gaps."""
    return conformed.build_calendar(
        views.read_chicago_rows(spark, data_dir),
        views.read_dallas_rows(spark, data_dir),
    )


def dallas_violations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the Dallas feed to one row per populated violation slot."""
    return dallas.unpivot_violations(
        dallas.STAR.silver(DALLAS.inspections(spark, data_dir))
    )


def chicago_violations_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the Chicago feed to one row per inspection with 25 violation slots."""
    return current.pivot_chicago_violations(views.chicago_inspections(spark, data_dir))


def chicago_inspections_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Chicago inspection with its license's name, address and risk as of the previous day."""
    columns = [
        "inspection_id",
        "license",
        "inspection_date",
        "results",
        *current.LICENSE_ATTRIBUTES,
    ]
    visits = materialize(
        views.read_chicago_visits(spark, data_dir).selectExpr(*columns)
    )
    return current.join_prior_license_version(visits, current.license_history(visits))


def zip_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer ZIP code repairs for rows dropped from silver only because they fail ZIP code rules."""
    return repairs.infer_zip_repairs(
        CHICAGO.inspections(spark, data_dir), DALLAS.inspections(spark, data_dir)
    )


def restaurant_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each restaurant's coordinates, repairing missing, zero or swapped values."""
    observations = current.restaurant_sightings(
        views.read_chicago_rows(spark, data_dir),
        views.read_dallas_rows(spark, data_dir),
    )
    return repairs.resolve_positions(observations)
