"""Report entry points, each of which reads from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starplate.audits.rows import with_load_lag
from starplate.plans import chicago, current, dallas, views
from starplate.reports import estimates, identity, places, sequences
from starplate.session import materialize
from starplate.sources.feeds import CHICAGO, DALLAS, for_each_feed, union_feeds
from starplate.sources.warehouse import GOLD, Warehouse


def chicago_failure_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next visit and the days until the next pass for each failed inspection."""
    return sequences.find_failure_follow_ups(views.read_chicago_visits(spark, data_dir))


def chicago_time_to_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly survival curve of time from failure to pass, censoring unresolved failures."""
    return sequences.compute_time_to_pass(views.read_chicago_visits(spark, data_dir))


def chicago_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed inspections per license."""
    return sequences.find_failure_streaks(views.read_chicago_visits(spark, data_dir))


def chicago_repeat_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each violation code is cited again at the same business's next visit."""
    return sequences.compute_repeat_violation_rates(
        views.chicago_inspections(spark, data_dir)
    )


def dallas_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Dallas score with the same restaurant's scores over the preceding year."""
    return sequences.compute_score_trend(views.dallas_inspections(spark, data_dir))


def chicago_overdue_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses that are still open but have had no completed inspection for over a year."""
    return sequences.find_overdue_licenses(views.read_chicago_visits(spark, data_dir))


def chicago_risk_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count licenses per ZIP code and risk class at the end of each quarter."""
    columns = [
        "inspection_id",
        "license",
        "inspection_date",
        *current.LICENSE_ATTRIBUTES,
    ]
    inspections = materialize(
        views.read_chicago_visits(spark, data_dir).selectExpr(*columns)
    )
    return sequences.build_risk_snapshots(
        current.license_history(inspections), inspections
    )


def chicago_nearby_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business's neighbours within 250 metres and how many of them failed their latest inspection."""
    return places.count_nearby_failures(views.read_chicago_visits(spark, data_dir))


def chicago_failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent grid cells where multiple restaurants have failed."""
    return places.find_failure_hotspots(views.read_chicago_visits(spark, data_dir))


def restaurant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurant keys that are likely duplicates caused by typos or alternative spellings."""
    restaurants = current.restaurants(
        views.read_chicago_rows(spark, data_dir),
        views.read_dallas_rows(spark, data_dir),
    )
    return identity.find_name_variants(restaurants)


def chicago_establishment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map restaurant keys to a shared establishment key across name, address and license changes."""
    return identity.cluster_establishments(
        chicago.dim_restaurant(views.read_chicago_rows(spark, data_dir))
    )


def approx_restaurants_inspected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct restaurants each city inspected per month, per year and overall from stored sketches."""
    sketches = union_feeds(
        chicago=estimates.build_monthly_restaurant_sketches(
            chicago.STAR, CHICAGO.inspections(spark, data_dir)
        ),
        dallas=estimates.build_monthly_restaurant_sketches(
            dallas.STAR, DALLAS.inspections(spark, data_dir)
        ),
    )
    return estimates.estimate_restaurants_per_period(
        Warehouse.scratch(spark).replace("restaurant_sketches", sketches, GOLD)
    )


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the lag from inspection to ingestion, per city and year."""
    return for_each_feed(
        lambda feed: estimates.compute_lag_quantiles(
            with_load_lag(feed.inspections(spark, data_dir))
        )
    )


def approx_common_violation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent free-text violation descriptions in the Dallas feed."""
    return estimates.find_frequent_violation_texts(DALLAS.inspections(spark, data_dir))
