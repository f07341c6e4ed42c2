"""Streaming job entry points. Each loads a data directory into a new warehouse and returns the stored result."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starplate.functions.dates import is_before
from starplate.plans import dallas
from starplate.session import run_concurrently, scratch_path, tune_partitions_for
from starplate.sources.feeds import (
    CHICAGO,
    DALLAS,
    FEEDS,
    Feed,
    union_feeds,
    normalize_column_names,
)
from starplate.sources.landing import deliver, create_landing_folder
from starplate.sources.warehouse import GOLD, Warehouse
from starplate.streaming import inferred, monitors, tables

# Arrival cutoffs for the first two waves of files in ``ingest_resume``. The third wave contains the rest.
WAVE_CUTOFFS = (datetime(2025, 4, 1, tzinfo=UTC), datetime(2025, 7, 1, tzinfo=UTC))

# Streaming facts are joined to dimensions built from loads before this timestamp.
DIMENSIONS_AS_OF = datetime(2024, 1, 1, tzinfo=UTC)


def bronze_chicago_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Chicago CSV files with an inferred schema that is persisted for later runs."""
    landing_dir = create_landing_folder(CHICAGO.files(spark, data_dir))
    return inferred.ingest_inferred(
        Warehouse.scratch(spark), landing_dir, "bronze_chicago_inferred"
    )


def bronze_dallas_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Dallas CSV files with an inferred schema that is persisted for later runs."""
    landing_dir = create_landing_folder(DALLAS.files(spark, data_dir))
    return inferred.ingest_inferred(
        Warehouse.scratch(spark), landing_dir, "bronze_dallas_inferred"
    )


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed in two runs with schema inference, and report typed and rescued values per column."""
    warehouse = Warehouse.scratch(spark)
    reports = run_concurrently(
        spark,
        *(partial(_infer_in_two_runs, warehouse, feed, data_dir) for feed in FEEDS),
    )
    return union_feeds(**{feed.name: report for feed, report in zip(FEEDS, reports)})


def stream_silver_chicago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the Chicago silver table from bronze."""
    return _run_streaming_job(
        Warehouse.scratch(spark), tables.append_chicago_silver, CHICAGO, data_dir
    )


def stream_dallas_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build Dallas facts, flagging restaurants and inspection types missing from the dimensions."""
    warehouse = Warehouse.scratch(spark)
    star = dallas.STAR
    history_df = star.valid_rows(
        DALLAS.inspections(spark, data_dir).filter(
            is_before("load_dt", DIMENSIONS_AS_OF)
        )
    )

    def write_dimension(dimension: str) -> None:
        warehouse.replace(
            star.dimension_table(dimension),
            star.dimensions[dimension](history_df),
            GOLD,
        )

    run_concurrently(
        spark,
        partial(write_dimension, "restaurant"),
        partial(write_dimension, "inspection_type"),
    )
    return _run_streaming_job(warehouse, tables.append_dallas_facts, DALLAS, data_dir)


def stream_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track failure counts for each Chicago quality rule per load date."""
    return _run_streaming_job(
        Warehouse.scratch(spark), monitors.track_rule_metrics, CHICAGO, data_dir
    )


def stream_dallas_rolling_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track counts and scores per Dallas ZIP code over four-week sliding windows, including late data."""
    return _run_streaming_job(
        Warehouse.scratch(spark), monitors.track_rolling_scores, DALLAS, data_dir
    )


def stream_license_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each Chicago license's current inspection status, regardless of row arrival order."""
    return _run_streaming_job(
        Warehouse.scratch(spark), monitors.track_license_status, CHICAGO, data_dir
    )


def stream_unresolved_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on failed inspections that were not followed by a pass within 30 days."""
    return _run_streaming_job(
        Warehouse.scratch(spark), monitors.track_unresolved_failures, CHICAGO, data_dir
    )


def _run_streaming_job(
    warehouse: Warehouse, job: Callable[..., DataFrame], feed: Feed, data_dir: str
) -> DataFrame:
    with tune_partitions_for(feed.inspections(warehouse.spark, data_dir)):
        return job(warehouse, feed.inspection_stream(warehouse.spark, data_dir))


def _infer_in_two_runs(warehouse: Warehouse, feed: Feed, data_dir: str) -> DataFrame:
    files_df = feed.files(warehouse.spark, data_dir)
    before_cutoff = is_before("arrived_at", WAVE_CUTOFFS[0])
    landing_dir = scratch_path(warehouse.spark, "landing")
    table = f"{feed.bronze_table}_inferred"
    for arrival_filter in (before_cutoff, ~before_cutoff):
        deliver(files_df.filter(arrival_filter), landing_dir)
        inferred.ingest_inferred(warehouse, landing_dir, table)
    return inferred.build_column_report(warehouse, table)
