"""Batch job entry points. Each reads a data directory, writes to a new warehouse and returns the stored result."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starplate.functions.dates import is_before
from starplate.jobs import refresh
from starplate.plans import chicago, current, dallas, views
from starplate.plans.star import StarSchema
from starplate.session import run_concurrently, tune_partitions_for
from starplate.sources.feeds import CHICAGO, DALLAS, FEEDS, Feed
from starplate.sources.landing import create_landing_folder
from starplate.sources.warehouse import BRONZE, GOLD, Warehouse

# Incremental jobs bootstrap from the loads before this cutoff, then apply the remaining loads.
FIRST_REFRESH = datetime(2024, 1, 1, tzinfo=UTC)
BACKFILL_FROM = datetime(2024, 7, 1, tzinfo=UTC)

# Start and end of the load time range that ``withdraw_loads`` rolls back.
BAD_LOAD_PERIOD = (datetime(2024, 4, 1, tzinfo=UTC), datetime(2024, 7, 1, tzinfo=UTC))


def silver_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse, deduplicate, score and validate the long-format Chicago feed."""
    return refresh.store_silver(
        Warehouse.scratch(spark), chicago.STAR, CHICAGO.inspections(spark, data_dir)
    )


def dim_chicago_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Chicago date dimension from inspection dates."""
    return refresh.store_dimension(
        _build_silver_warehouse(spark, data_dir, chicago.STAR), chicago.STAR, "date"
    )


def dim_chicago_inspection_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Chicago inspection type dimension, categorising types and assigning keys in name order."""
    return refresh.store_dimension(
        _build_silver_warehouse(spark, data_dir, chicago.STAR),
        chicago.STAR,
        "inspection_type",
    )


def dim_chicago_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Chicago restaurant dimension with hash keys, keeping every distinct set of attributes."""
    return refresh.store_dimension(
        _build_silver_warehouse(spark, data_dir, chicago.STAR),
        chicago.STAR,
        "restaurant",
    )


def dim_chicago_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Chicago violation dimension: codes, descriptions and a severity derived from the description."""
    return refresh.store_dimension(
        _build_silver_warehouse(spark, data_dir, chicago.STAR),
        chicago.STAR,
        "violation",
    )


def fact_chicago_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Chicago inspection fact table from silver, with restaurant, date and type keys."""
    return refresh.store_fact(
        _build_silver_warehouse(spark, data_dir, chicago.STAR), chicago.STAR
    )


def fact_chicago_inspection_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking Chicago inspection facts to their violations."""
    return refresh.store_gold(
        _build_silver_warehouse(spark, data_dir, chicago.STAR), chicago.STAR
    )


def refresh_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all eight Chicago tables from CSV files and return a summary of each."""
    return _refresh(spark, data_dir, chicago.STAR)


def refresh_chicago_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the Chicago tables through to gold, including files with changed headers."""
    return _refresh(spark, data_dir, chicago.STAR, by_header=True)


def chicago_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Chicago rows rejected from silver, with all rejection reasons."""
    bronze_df = CHICAGO.inspections(spark, data_dir)
    return refresh.store_silver_and_quarantine(
        Warehouse.scratch(spark), chicago.STAR, bronze_df
    )


def silver_dallas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the columns of the wide-format Dallas feed, then deduplicate, summarise and validate it."""
    return refresh.store_silver(
        Warehouse.scratch(spark), dallas.STAR, DALLAS.inspections(spark, data_dir)
    )


def dim_dallas_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Dallas date dimension from inspection dates."""
    return refresh.store_dimension(
        _build_silver_warehouse(spark, data_dir, dallas.STAR), dallas.STAR, "date"
    )


def dim_dallas_inspection_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Dallas inspection type dimension, assigning keys in name order."""
    return refresh.store_dimension(
        _build_silver_warehouse(spark, data_dir, dallas.STAR),
        dallas.STAR,
        "inspection_type",
    )


def dim_dallas_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Dallas restaurant dimension with hash keys, keeping every distinct set of attributes."""
    return refresh.store_dimension(
        _build_silver_warehouse(spark, data_dir, dallas.STAR), dallas.STAR, "restaurant"
    )


def dim_dallas_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Dallas violation dimension from the distinct values in the violation slot columns."""
    return refresh.store_dimension(
        _build_silver_warehouse(spark, data_dir, dallas.STAR), dallas.STAR, "violation"
    )


def fact_dallas_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Dallas inspection fact table from silver, with restaurant, date and type keys."""
    return refresh.store_fact(
        _build_silver_warehouse(spark, data_dir, dallas.STAR), dallas.STAR
    )


def fact_dallas_inspection_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking Dallas inspection facts to violations by restaurant and month."""
    return refresh.store_gold(
        _build_silver_warehouse(spark, data_dir, dallas.STAR), dallas.STAR
    )


def refresh_dallas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all eight Dallas tables from CSV files and return a summary of each."""
    return _refresh(spark, data_dir, dallas.STAR)


def refresh_dallas_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the Dallas tables through to gold, including files with changed headers."""
    return _refresh(spark, data_dir, dallas.STAR, by_header=True)


def dallas_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Dallas rows rejected from silver, with all rejection reasons."""
    bronze_df = DALLAS.inspections(spark, data_dir)
    return refresh.store_silver_and_quarantine(
        Warehouse.scratch(spark), dallas.STAR, bronze_df
    )


def refresh_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both feeds' sixteen tables from CSV files with any header, and report changed-header row counts."""
    landing_dirs = {
        feed.name: create_landing_folder(feed.files(spark, data_dir)) for feed in FEEDS
    }
    histories = {feed.name: feed.inspections(spark, data_dir) for feed in FEEDS}
    with tune_partitions_for(*histories.values()):
        return refresh.refresh_cities(Warehouse.scratch(spark), landing_dirs, histories)


def inspections_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both cities' current inspections into one conformed table."""
    return Warehouse.scratch(spark).replace(
        "inspections_conformed", views.read_all_inspections(spark, data_dir), GOLD
    )


def chicago_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a change feed of the inspections inserted or updated since the first refresh."""
    loads = _split_loads(CHICAGO.inspections(spark, data_dir), FIRST_REFRESH)
    existing_df, incoming_df = (
        current.chicago_inspections(chicago.STAR.valid_rows(load)) for load in loads
    )
    return Warehouse.scratch(spark).replace(
        "chicago_changes",
        current.detect_inspection_changes(existing_df, incoming_df),
        GOLD,
    )


def _split_loads(bronze_df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those loaded before ``cutoff`` and those loaded at or after it."""
    before_cutoff = is_before("load_dt", cutoff)
    return bronze_df.filter(before_cutoff), bronze_df.filter(~before_cutoff)


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, star: StarSchema
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    refresh.store_silver(warehouse, star, star.feed.inspections(spark, data_dir))
    return warehouse


def _refresh(
    spark: SparkSession, data_dir: str, star: StarSchema, by_header: bool = False
) -> DataFrame:
    landing_dir = create_landing_folder(star.feed.files(spark, data_dir))
    history_df = star.feed.inspections(spark, data_dir)
    return refresh.refresh(
        Warehouse.scratch(spark), star, landing_dir, history_df, by_header=by_header
    )


def _run_in_two_loads(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame], *feeds: Feed
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    initial_dfs, incremental_dfs = zip(
        *(
            _split_loads(feed.inspections(spark, data_dir), FIRST_REFRESH)
            for feed in feeds
        )
    )
    with tune_partitions_for(*initial_dfs):
        job(warehouse, *initial_dfs)
        return job(warehouse, *incremental_dfs)
