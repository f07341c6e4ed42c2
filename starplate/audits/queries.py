"""Audit queries that run against a data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from starplate.audits import files, rows, star
from starplate.functions.dates import utc_date
from starplate.jobs import refresh
from starplate.operators import profile
from starplate.plans import chicago, dallas, views
from starplate.plans.star import StarSchema
from starplate.session import run_concurrently
from starplate.sources.feeds import CHICAGO, DALLAS, Feed, for_each_feed, union_feeds
from starplate.sources.warehouse import QUARANTINE, Warehouse


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's schema from its headers and all values, and store it for later ingestion."""
    inferred = for_each_feed(
        lambda feed: files.inferred_columns(feed.files(spark, data_dir))
    )
    return (
        Warehouse.scratch(spark).replace("inferred_columns", inferred).drop("position")
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift for each landing file."""
    return for_each_feed(
        lambda feed: files.detect_header_drift(feed.files(spark, data_dir), feed)
    )


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed CSV records and quarantine them with all their fields."""
    malformed = for_each_feed(
        lambda feed: files.malformed_records(feed.files(spark, data_dir), feed)
    )
    return (
        Warehouse.scratch(spark)
        .replace("malformed_records", malformed, QUARANTINE)
        .drop("fields")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered under a new name and would be loaded twice."""
    return files.find_resent_files(
        for_each_feed(lambda feed: feed.files(spark, data_dir))
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, date range and load lag of each ingested file."""
    return for_each_feed(
        lambda feed: rows.summarize_deliveries(feed.inspections(spark, data_dir))
    )


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each of the twelve data quality rules."""
    return rows.summarize_rule_outcomes(
        CHICAGO.inspections(spark, data_dir), DALLAS.inspections(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for every bronze column."""
    return for_each_feed(
        lambda feed: profile.column_profile(feed.inspections(spark, data_dir))
    )


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load date with a rolling baseline and flag anomalous volumes, rejections and gaps."""
    return _audit_each_star(spark, data_dir, rows.unusual_loads)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in each categorical column from one load year to the next."""

    def compute_drift(feed: Feed) -> DataFrame:
        bronze = feed.inspections(spark, data_dir).withColumn(
            "load_year", year(utc_date("load_dt"))
        )
        return profile.value_drift(bronze, rows.CODED_COLUMNS[feed.name], "load_year")

    return for_each_feed(compute_drift)


def chicago_violation_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered inspections whose violation rows do not match the feed's declared count."""
    return rows.find_violation_count_mismatches(
        views.read_chicago_rows(spark, data_dir)
    )


def dallas_feed_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or incorrect critical flag, year and month values in the Dallas feed, per month."""
    return rows.count_field_mismatches(DALLAS.inspections(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's row counts from bronze to the fact table."""
    return _audit_each_star(spark, data_dir, star.reconcile)


def gold_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key uniqueness metrics for each of the twelve gold tables."""
    return _audit_each_star(spark, data_dir, star.key_quality).drop("feed")


def gold_foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the stored star schemas and count unreferenced parent keys."""
    warehouse = Warehouse.scratch(spark)

    def store_and_audit(city: StarSchema, bronze: DataFrame) -> DataFrame:
        refresh.store_silver(warehouse, city, bronze)
        refresh.store_gold(warehouse, city)
        return star.check_foreign_keys(warehouse, city)

    return _audit_each_star(spark, data_dir, store_and_audit).drop("feed")


def restaurant_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants whose fact rows are duplicated or dropped by the dimension lookup."""
    return _audit_each_star(spark, data_dir, star.lookup_effects)


def dallas_bridge_misattribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations that the month-based bridge table links to the wrong inspection or leaves unlinked."""
    return star.find_misattributed_violations(views.read_dallas_rows(spark, data_dir))


def _audit_each_star(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[StarSchema, DataFrame], DataFrame],
) -> DataFrame:
    stars = (chicago.STAR, dallas.STAR)
    results = run_concurrently(
        spark,
        *(
            partial(audit, city, city.feed.inspections(spark, data_dir))
            for city in stars
        )
    )
    return union_feeds(
        **{city.feed.name: result for city, result in zip(stars, results)}
    )
