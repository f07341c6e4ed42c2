"""Queries that run a pipeline up to a given step and return that step's output for the entire feed."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from starplate.functions import classify, keys
from starplate.functions.dates import is_before
from starplate.jobs import refresh
from starplate.operators import dimensions, quality, reshape
from starplate.operators.joins import skew_join, lookup
from starplate.operators.repeats import deduplicate_rows
from starplate.plans import chicago, dallas, star
from starplate.plans.views import read_chicago_rows, read_dallas_rows
from starplate.session import materialize, scratch_path
from starplate.sources.feeds import CHICAGO, DALLAS
from starplate.sources.landing import (
    deliver,
    create_landing_folder,
    with_file_lineage,
    with_load_time,
)
from starplate.sources.warehouse import BRONZE, SILVER, Warehouse
from starplate.streaming import plain_csv

RELOAD_TIME = datetime(2026, 1, 1, tzinfo=UTC)
SECOND_RUN_TIME = datetime(2025, 6, 1, tzinfo=UTC)

# Human-readable identifying columns for each feed's rows.
_FINDING_COLUMNS = ["inspection_id", "violation_code", "source_file_name"]
_VISIT_COLUMNS = ["restaurant_name", "inspection_date", "source_file_name"]


# Ingestion and storage


def csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all Chicago files as a stream of typed rows."""
    landing_dir = create_landing_folder(CHICAGO.files(spark, data_dir))
    return plain_csv.append_stream(
        spark,
        landing_dir,
        CHICAGO,
        scratch_path(spark, "rows"),
        scratch_path(spark, "progress"),
    )


def append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all Dallas files to one directory in two incremental runs, split by arrival time."""
    landing_dir, output_dir, checkpoint_dir = (
        scratch_path(spark, label) for label in ("landing", "rows", "progress")
    )
    in_first_run = is_before("arrived_at", SECOND_RUN_TIME)
    for arrival_filter in (in_first_run, ~in_first_run):
        deliver(DALLAS.files(spark, data_dir).filter(arrival_filter), landing_dir)
        df = plain_csv.append_stream(
            spark, landing_dir, DALLAS, output_dir, checkpoint_dir
        )
    return df


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage file name and size in bytes of each non-empty Chicago file."""
    files_df = spark.read.format("binaryFile").load(
        create_landing_folder(CHICAGO.files(spark, data_dir))
    )
    return with_file_lineage(files_df).select("source_file_name", "length")


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a fixed load timestamp to the Chicago feed, as in a reproducible reload."""
    return with_load_time(
        CHICAGO.inspections(spark, data_dir).select(*_FINDING_COLUMNS), at=RELOAD_TIME
    )


def raw_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Dallas feed as stored in bronze, with raw header names containing spaces and hyphens."""
    df = DALLAS.with_header_names(DALLAS.inspections(spark, data_dir))
    return Warehouse.scratch(spark).replace(dallas.STAR.bronze_table, df, BRONZE)


def refresh_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all Chicago findings to a table, overwrite it with the valid ones and return the result."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "findings", CHICAGO.inspections(spark, data_dir).select(*_FINDING_COLUMNS)
    )
    return warehouse.replace("findings", expect_or_drop(spark, data_dir))


def table_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of valid findings and return its tag and size from the Spark catalog."""
    warehouse = Warehouse.scratch(spark)
    database = f"scratch_{uuid.uuid4().hex}"
    warehouse.replace("findings", expect_or_drop(spark, data_dir))
    warehouse.tag("findings", SILVER)
    warehouse.publish("findings", database)
    return refresh.summarize_published(spark, database, ["findings"])


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Chicago input to the silver layer."""
    return CHICAGO.inspections(spark, data_dir)


# Cleansing


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Dallas feed with silver column names."""
    return dallas.standardize(DALLAS.inspections(spark, data_dir))


def prefer_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the Chicago feed, preferring cleaned names, addresses and cities over raw values."""
    return chicago.standardize(CHICAGO.inspections(spark, data_dir))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Chicago feed within each source file."""
    return deduplicate_rows(prefer_cleaned(spark, data_dir))


def extend_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add derived columns to the deduplicated Chicago feed, before applying data quality rules."""
    return chicago.derive(dedupe_rows(spark, data_dir))


def staged_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add derived columns to the deduplicated Dallas feed, before applying filters."""
    return dallas.derive(deduplicate_rows(project_rename(spark, data_dir)))


def result_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw result with its score and row count."""
    counts_df = CHICAGO.inspections(spark, data_dir).groupBy("results").count()
    return counts_df.withColumn("score", chicago.result_score())


def classify_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw inspection type with its category and row count."""
    counts_df = CHICAGO.inspections(spark, data_dir).groupBy("inspection_type").count()
    return counts_df.withColumn(
        "inspection_category", chicago.inspection_category("inspection_type")
    )


def classify_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct violation description with its severity and row count."""
    counts_df = (
        CHICAGO.inspections(spark, data_dir).groupBy("violation_description").count()
    )
    patterns = {
        f"(?i){keyword}": level for keyword, level in chicago.SEVERITIES.items()
    }
    severity = classify.classify_regex(
        "violation_description", patterns, chicago.LOWEST_SEVERITY
    )
    return counts_df.withColumn("severity_level", severity)


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated violation slots in each Dallas bronze row."""
    return dallas.derive(project_rename(spark, data_dir)).select(
        *_VISIT_COLUMNS, "violation_count"
    )


def any_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each Dallas bronze row has a critical violation: true, false or null if unknown."""
    return dallas.derive(project_rename(spark, data_dir)).select(
        *_VISIT_COLUMNS, "has_critical_any"
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chicago silver rows with a non-null violation code."""
    return _select_chicago_silver(spark, data_dir).filter(
        quality.not_null("violation_code")
    )


# Data quality rules. A query named after a rule applies only that rule and returns the bronze rows that pass.


def reject_implausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Dallas bronze rows whose score is plausible given their violations."""
    return dallas.STAR.plausible(project_rename(spark, data_dir)).select(
        *_VISIT_COLUMNS, "inspection_score", "violation_count"
    )


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chicago bronze rows that pass all six rules, including duplicates."""
    return chicago.STAR.valid_rows(CHICAGO.inspections(spark, data_dir)).select(
        *_FINDING_COLUMNS
    )


def dba_name_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chicago rows with a non-null raw or cleaned DBA name."""
    return _apply_chicago_rule(spark, data_dir, "dba_name_not_null", "dba_name")


def inspection_date_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chicago rows with a non-null inspection date."""
    return _apply_chicago_rule(
        spark, data_dir, "inspection_date_not_null", "inspection_date"
    )


def inspection_type_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chicago rows with a non-null inspection type."""
    return _apply_chicago_rule(
        spark, data_dir, "inspection_type_not_null", "inspection_type"
    )


def zip_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chicago rows with a non-null ZIP code."""
    return _apply_chicago_rule(spark, data_dir, "zip_not_null", "zip")


def zip_valid_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chicago rows whose ZIP code was flagged as valid upstream."""
    return _apply_chicago_rule(spark, data_dir, "zip_valid_flag", "zip")


def results_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chicago rows with a non-null result."""
    return _apply_chicago_rule(spark, data_dir, "results_not_null", "results")


def dallas_restaurant_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Dallas rows with a non-null restaurant name."""
    return _apply_dallas_rule(spark, data_dir, "dallas_restaurant_not_null")


def dallas_inspection_date_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Dallas rows with a non-null inspection date."""
    return _apply_dallas_rule(spark, data_dir, "dallas_inspection_date_not_null")


def dallas_inspection_type_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Dallas rows with a non-null inspection type."""
    return _apply_dallas_rule(
        spark, data_dir, "dallas_inspection_type_not_null", "inspection_type"
    )


def dallas_zip_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Dallas rows with a non-null ZIP code."""
    return _apply_dallas_rule(spark, data_dir, "dallas_zip_not_null", "zip")


def dallas_zip_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Dallas rows with a five-digit ZIP code."""
    return _apply_dallas_rule(spark, data_dir, "dallas_zip_valid", "zip")


def dallas_score_le_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Dallas rows with a score of at most 100."""
    return _apply_dallas_rule(
        spark, data_dir, "dallas_score_le_100", "inspection_score"
    )


# Dimensions and reshaping


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct inspection types in Chicago silver."""
    return dimensions.distinct_values(
        read_chicago_rows(spark, data_dir), "inspection_type"
    )


def sequence_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection types in Chicago silver with sequential surrogate keys."""
    return star.dim_type(read_chicago_rows(spark, data_dir))


def hashed_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Chicago restaurant dimension from the four attributes in its hash key."""
    attributes = {name: name for name in chicago.RESTAURANT_KEY_COLUMNS}
    return dimensions.hashed_dimension(
        read_chicago_rows(spark, data_dir),
        "restaurant_key",
        chicago.restaurant_key(),
        attributes,
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension from Chicago bronze, including dates filtered out of silver."""
    dated_df = CHICAGO.inspections(spark, data_dir).filter(
        quality.not_null("inspection_date")
    )
    return dimensions.date_dimension(dated_df, "inspection_date")


def unpivot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot Dallas bronze to one row per populated violation slot."""
    return reshape.unpivot_slots(
        project_rename(spark, data_dir), dallas.SLOT_COLUMNS, "violation_desc"
    )


def unpivot_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the populated violation slots in Dallas silver, keeping the parent inspection's key."""
    silver_df = dallas.with_derived_keys(
        dallas.STAR.silver(DALLAS.inspections(spark, data_dir))
    )
    return reshape.unpivot_slots(
        silver_df, dallas.SLOT_COLUMNS, "violation_desc", keep=["inspection_fact_key"]
    )


# Keys


def entity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the restaurant key for each Chicago silver row from its own attributes."""
    silver_df = _select_chicago_silver(spark, data_dir, *chicago.RESTAURANT_KEY_COLUMNS)
    return silver_df.select(
        *_FINDING_COLUMNS, chicago.restaurant_key().alias("restaurant_key")
    )


def value_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the violation key for each Chicago silver row."""
    return _select_chicago_silver(spark, data_dir).withColumn(
        "violation_key", chicago.violation_key()
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date key for each Chicago silver row."""
    return _select_chicago_silver(spark, data_dir, "inspection_date").withColumn(
        "date_key", keys.date_key("inspection_date")
    )


def event_key_from_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact key for each Chicago silver row from its inspection ID and date."""
    return date_key(spark, data_dir).withColumn(
        "inspection_fact_key", chicago.fact_key()
    )


def event_key_from_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact key for each Dallas silver row from its restaurant, date and inspection type."""
    silver_df = _select_dallas_silver(
        spark, data_dir, "street_address", "zip", "inspection_type"
    )
    return dallas.with_derived_keys(silver_df).select(
        *_VISIT_COLUMNS, "inspection_fact_key"
    )


def bridge_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bridge key linking each Dallas violation to its parent inspection."""
    violations_df = unpivot_with_parent(spark, data_dir).withColumn(
        "violation_key", dallas.violation_key()
    )
    return violations_df.select(
        "inspection_fact_key",
        "violation_key",
        star.bridge_key().alias("inspection_violation_key"),
    )


# Lookups. Each query keeps all matches to show which rows the join drops or duplicates.


def join_entity_by_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Chicago silver to the restaurant dimension on license, address and ZIP code."""
    silver_df = _select_chicago_silver(spark, data_dir, *chicago.RESTAURANT_JOIN_KEYS)
    restaurants_df = chicago.dim_restaurant(read_chicago_rows(spark, data_dir))
    joined_df = lookup(
        silver_df, restaurants_df, chicago.RESTAURANT_JOIN_KEYS, ["restaurant_key"]
    )
    return joined_df.select(*_FINDING_COLUMNS, "restaurant_key")


def join_entity_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Dallas silver to the restaurant dimension on name, address and ZIP code."""
    silver_df = _select_dallas_silver(spark, data_dir, "street_address", "zip")
    restaurants_df = dallas.dim_restaurant(read_dallas_rows(spark, data_dir))
    return lookup(
        silver_df, restaurants_df, dallas.RESTAURANT_LOOKUP, ["restaurant_key"]
    ).select(*_VISIT_COLUMNS, "restaurant_key")


def join_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Dallas silver to the date dimension to look up the date key."""
    dates_df = star.dim_date(read_dallas_rows(spark, data_dir))
    return star.with_date_key(_select_dallas_silver(spark, data_dir), dates_df).select(
        *_VISIT_COLUMNS, "date_key"
    )


def join_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Dallas silver to the inspection type dimension to look up the surrogate key."""
    silver_df = _select_dallas_silver(spark, data_dir, "inspection_type")
    types_df = star.dim_type(read_dallas_rows(spark, data_dir))
    return star.with_type_key(silver_df, types_df).select(
        *_VISIT_COLUMNS, "inspection_type_sk"
    )


def join_fact_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Chicago silver to fact keys on inspection ID, including the fact row count per key."""
    silver_df, fact_df = _build_silver_and_fact(spark, data_dir, chicago.STAR)
    counts_df = reshape.count_copies(
        fact_df, ["inspection_id", "inspection_fact_key"], "fact_rows"
    )
    return skew_join(silver_df.select(*_FINDING_COLUMNS), counts_df, ["inspection_id"])


def join_violation_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Chicago silver to the violation dimension on violation code."""
    violations_df = chicago.dim_violation(read_chicago_rows(spark, data_dir))
    joined_df = skew_join(
        _select_chicago_silver(spark, data_dir), violations_df, ["violation_code"]
    )
    return joined_df.select(*_FINDING_COLUMNS, "violation_key", "severity_level")


def join_computed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Dallas silver to fact keys on restaurant and month, including the fact row count per key."""
    silver_df, fact_df = _build_silver_and_fact(spark, data_dir, dallas.STAR)
    counts_df = reshape.count_copies(
        dallas.in_declared_month(fact_df),
        [*dallas.MONTH_JOIN_KEYS, "inspection_fact_key"],
        "fact_rows",
    )
    inspections_df = dallas.with_restaurant_month_keys(silver_df).select(
        *_VISIT_COLUMNS, *dallas.MONTH_JOIN_KEYS
    )
    return skew_join(inspections_df, counts_df, dallas.MONTH_JOIN_KEYS).drop(
        *dallas.MONTH_JOIN_KEYS
    )


def join_violation_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unpivoted Dallas silver to the violation dimension on description to look up the violation key."""
    violations_df = dallas.dim_violation(read_dallas_rows(spark, data_dir))
    return skew_join(
        unpivot_with_parent(spark, data_dir), violations_df, ["violation_desc"]
    )


def _apply_chicago_rule(
    spark: SparkSession, data_dir: str, rule: str, *extra_columns: str
) -> DataFrame:
    return (
        prefer_cleaned(spark, data_dir)
        .filter(chicago.RULES[rule])
        .select(*_FINDING_COLUMNS, *extra_columns)
    )


def _apply_dallas_rule(
    spark: SparkSession, data_dir: str, rule: str, *extra_columns: str
) -> DataFrame:
    return (
        project_rename(spark, data_dir)
        .filter(dallas.RULES[rule])
        .select(*_VISIT_COLUMNS, *extra_columns)
    )


def _select_chicago_silver(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return chicago.STAR.silver_columns(
        CHICAGO.inspections(spark, data_dir), *_FINDING_COLUMNS, *extra_columns
    )


def _select_dallas_silver(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return dallas.STAR.silver_columns(
        DALLAS.inspections(spark, data_dir), *_VISIT_COLUMNS, *extra_columns
    )


def _build_silver_and_fact(
    spark: SparkSession, data_dir: str, model: star.StarSchema
) -> tuple[DataFrame, DataFrame]:
    bronze_df = model.feed.inspections(spark, data_dir)
    silver_df = materialize(
        model.silver_columns(bronze_df, *model.gold_inputs, "source_file_name")
    )
    return silver_df, model.fact(
        silver_df,
        *(model.dimensions[dim_name](silver_df) for dim_name in star.FACT_DIMENSIONS),
    )
