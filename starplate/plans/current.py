"""Current-state tables with one row per entity, where later deliveries supersede earlier ones.

Unless noted otherwise, each function takes silver rows and tolerates duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starplate.functions.sql import exprs, labels_where
from starplate.operators.joins import as_of_join
from starplate.operators.latest import (
    build_scd2_versions,
    top_rows_with_ties,
    top_row_per_key,
)
from starplate.operators.repeats import deduplicate_rows
from starplate.operators.reshape import pivot_slots, unpivot_slots
from starplate.plans import chicago, dallas, star
from starplate.sources.feeds import union_feeds

# Deliveries are ordered by load time, then by source file path.
DELIVERY_COLUMNS = ["load_dt", "source_file_path"]

# Tie-breakers for conflicting rows of an inspection within one delivery. The highest-sorting row is kept.
_CHICAGO_PRECEDENCE = [
    "inspection_date",
    "results",
    "inspection_type",
    "dba_name",
    "address",
    "zip",
    "license",
    "risk",
    "latitude",
    "longitude",
]
_DALLAS_PRECEDENCE = [
    "inspection_score",
    "violation_count",
    "has_critical",
    "restaurant_name",
    "street_address",
    "zip",
]
_RESTAURANT_PRECEDENCE = (
    "last_inspected, load_dt, risk, latitude, longitude, restaurant_name, address, zip"
)

# Array columns of ``chicago_inspections`` that hold an inspection's violations.
VIOLATION_ARRAY_COLUMNS = ["codes", "severities", "citations"]

# A change in any of these columns starts a new SCD Type 2 version of a license.
LICENSE_ATTRIBUTES = ["dba_name", "address", "zip", "risk"]

# A change in any of these columns marks a redelivered inspection as an update.
CHANGE_TRACKED_COLUMNS = [
    "inspection_date",
    "inspection_type",
    "restaurant_key",
    "results",
    "violation_count",
]


def get_latest_chicago_visits(rows: DataFrame) -> DataFrame:
    """Return the latest delivered record per inspection ID, without violations. Requires one shuffle."""
    rows_with_id = rows.filter("inspection_id IS NOT NULL")
    latest = top_row_per_key(
        rows_with_id, ["inspection_id"], [*DELIVERY_COLUMNS, *_CHICAGO_PRECEDENCE]
    )
    return _derive_visit_columns(latest, *DELIVERY_COLUMNS)


def chicago_inspections(rows: DataFrame) -> DataFrame:
    """Return ``get_latest_chicago_visits`` rows with the latest delivery's violations, avoiding a bridge join.

    ``codes`` holds the distinct violation codes. ``citations`` lists them in order, each with its
    highest-sorting description, and ``severities`` holds the severity of each description. All three arrays
    are bounded by the size of the city's violation catalog, regardless of an inspection's row count.
    Spark prunes any that are not selected.
    """
    with_severity = rows.filter("inspection_id IS NOT NULL").withColumn(
        "severity_level", chicago.severity()
    )
    deliveries = with_severity.groupBy("inspection_id", *DELIVERY_COLUMNS).agg(
        *exprs(
            f"max(struct({', '.join(_CHICAGO_PRECEDENCE)})) AS visit",
            "collect_set(violation_code) AS codes",
            """sort_array(collect_set(struct(violation_code, violation_description, severity_level))
                          FILTER (WHERE violation_code IS NOT NULL)) AS wordings""",
        )
    )
    is_last_for_code = "(wording, i) -> NOT wording.violation_code <=> get(wordings, i + 1).violation_code"
    with_citations = deliveries.selectExpr(
        "inspection_id",
        *DELIVERY_COLUMNS,
        "visit.*",
        "codes",
        "size(codes) AS violation_count",
        f"filter(wordings, {is_last_for_code}) AS citations",
        "citations.severity_level AS severities",
    )
    latest = top_row_per_key(with_citations, ["inspection_id"], DELIVERY_COLUMNS)
    return _derive_visit_columns(
        latest, "violation_count", *DELIVERY_COLUMNS, *VIOLATION_ARRAY_COLUMNS
    )


def _derive_visit_columns(visits: DataFrame, *extra_columns: str) -> DataFrame:
    derived = visits.withColumns(
        {"restaurant_key": chicago.restaurant_key(), "score": chicago.result_score()}
    )
    return derived.selectExpr(
        "inspection_id",
        "restaurant_key",
        "license",
        "dba_name",
        "address",
        "zip",
        "risk",
        "latitude",
        "longitude",
        "inspection_date",
        "inspection_type",
        "results",
        "score",
        f"score <=> {chicago.FAIL} AS failed",
        *extra_columns,
    )


def get_latest_chicago_citations(silver: DataFrame) -> DataFrame:
    """Return one row per inspection and violation code from the inspection's latest delivery.

    The input must be deduplicated because rows are counted. Rows with a null code are kept to record
    deliveries that removed all of an inspection's violations.
    """
    citation_keys = ["inspection_id", *DELIVERY_COLUMNS, "violation_code"]
    description_counts = (
        silver.filter("inspection_id IS NOT NULL")
        .groupBy(*citation_keys, "violation_description")
        .count()
    )
    return (
        top_rows_with_ties(description_counts, ["inspection_id"], DELIVERY_COLUMNS)
        .groupBy(*citation_keys)
        .agg(
            *exprs(
                "max(violation_description) AS violation_description",
                "sum(count) AS citation_count",
            )
        )
    )


def build_chicago_bridge(citations: DataFrame) -> DataFrame:
    """Build the bridge table from ``get_latest_chicago_citations``, dropping null codes and adding severity."""
    with_severity = citations.filter("violation_code IS NOT NULL").withColumn(
        "severity_level", chicago.severity()
    )
    return with_severity.select(
        "inspection_id",
        "violation_code",
        "violation_description",
        "severity_level",
        "citation_count",
    )


def pivot_chicago_violations(inspections: DataFrame) -> DataFrame:
    """Pivot current inspections to the Dallas wide format, with one description per slot in code order."""
    descriptions_expr = "transform(citations, c -> coalesce(c.violation_description, c.violation_code)) AS texts"
    with_descriptions = inspections.selectExpr(
        "inspection_id", "inspection_date", "results", descriptions_expr
    )
    return pivot_slots(with_descriptions, "texts", dallas.SLOT_COLUMNS)


def get_latest_chicago_violation_codes(rows: DataFrame) -> DataFrame:
    """Return the latest description per violation code, flagging codes whose descriptions differ in severity."""
    descriptions = (
        rows.filter("violation_code IS NOT NULL")
        .groupBy(
            "violation_code",
            expr("violation_description AS wording"),
            "inspection_date",
        )
        .agg(expr("max(load_dt) AS load_dt"))
        .withColumn("severity", chicago.severity("wording"))
    )
    non_null_filter = "FILTER (WHERE wording IS NOT NULL)"
    codes = descriptions.groupBy("violation_code").agg(
        *exprs(
            f"(max(struct(inspection_date, load_dt, wording)) {non_null_filter}).wording AS violation_description",
            "count(DISTINCT wording) AS wording_count",
            f"NOT min(severity) {non_null_filter} <=> max(severity) {non_null_filter} AS severity_conflict",
        )
    )
    return codes.select(
        chicago.violation_key().alias("violation_key"),
        "violation_code",
        "violation_description",
        chicago.severity().alias("severity_level"),
        "wording_count",
        "severity_conflict",
    )


def license_history(visits: DataFrame) -> DataFrame:
    """Build SCD Type 2 license history from ``get_latest_chicago_visits``, using each day's highest inspection ID."""
    licensed = visits.filter("license IS NOT NULL")
    daily_latest = top_row_per_key(
        licensed, ["license", "inspection_date"], ["inspection_id"]
    )
    return build_scd2_versions(
        daily_latest, "license", "inspection_date", LICENSE_ATTRIBUTES
    )


def join_prior_license_version(visits: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each ``get_latest_chicago_visits`` row to the license version in effect on the previous day.

    This reflects what was on record before the inspection. A license's first inspection date has no prior version.
    """
    with_as_of_date = visits.selectExpr(
        "inspection_id",
        "license",
        "inspection_date",
        "results",
        "inspection_date - 1 AS eve",
    )
    return as_of_join(
        with_as_of_date, history, "license", "eve", "valid_from"
    ).selectExpr(
        "inspection_id",
        "license",
        "inspection_date",
        "results",
        *(f"{name} AS prior_{name}" for name in ("version", *LICENSE_ATTRIBUTES)),
        "datediff(inspection_date, valid_from) AS days_on_record",
    )


def detect_inspection_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return inserts and updates by comparing the current inspections from later loads with ``existing``."""
    old_values = existing.selectExpr(
        "inspection_id", f"struct({', '.join(CHANGE_TRACKED_COLUMNS)}) AS old"
    )
    changed_columns = labels_where(
        {
            name: f"old IS NOT NULL AND NOT old.{name} <=> {name}"
            for name in CHANGE_TRACKED_COLUMNS
        }
    )
    compared = incoming.join(old_values, "inspection_id", "left").withColumn(
        "changed_columns", changed_columns
    )
    return compared.filter("old IS NULL OR size(changed_columns) > 0").selectExpr(
        "inspection_id",
        "if(old IS NULL, 'insert', 'update') AS change_type",
        "changed_columns",
        "old.results AS old_results",
        "results AS new_results",
        "old.violation_count AS old_violation_count",
        "violation_count AS new_violation_count",
        "load_dt",
    )


def dallas_inspections(rows: DataFrame) -> DataFrame:
    """Return the latest delivered record per restaurant, inspection date and inspection type."""
    versions = dallas.with_derived_keys(rows).selectExpr(
        "*", "has_critical_any IS TRUE AS has_critical"
    )
    latest = top_row_per_key(
        versions, ["inspection_fact_key"], [*DELIVERY_COLUMNS, *_DALLAS_PRECEDENCE]
    )
    # Recomputing the restaurant key is cheaper than carrying it through the shuffle.
    return latest.withColumn("restaurant_key", dallas.restaurant_key()).selectExpr(
        "inspection_fact_key",
        "restaurant_key",
        "restaurant_name",
        "street_address",
        "zip",
        "inspection_date",
        "inspection_type",
        "inspection_score",
        "violation_count",
        "has_critical",
        *DELIVERY_COLUMNS,
    )


def get_latest_dallas_citations(
    rows: DataFrame, key_columns: Sequence[str] = ("inspection_fact_key",)
) -> DataFrame:
    """Return one row per inspection and distinct violation description from the inspection's latest delivery.

    ``key_columns`` identifies an inspection. Rows without violations are kept with a null description to
    record deliveries that removed all violations. Slots are unpivoted after the shuffle, so key and lineage
    columns are shuffled once rather than once per description.
    """
    parent_columns = [*key_columns, *DELIVERY_COLUMNS]
    deduplicated = deduplicate_rows(
        dallas.with_derived_keys(rows).select(*parent_columns, *dallas.SLOT_COLUMNS)
    )
    latest = top_rows_with_ties(deduplicated, key_columns, DELIVERY_COLUMNS)
    slots = unpivot_slots(
        latest,
        dallas.SLOT_COLUMNS,
        "violation_desc",
        keep=parent_columns,
        keep_empty=True,
    )
    return slots.groupBy(*parent_columns, "violation_desc").agg(
        expr("min(slot) AS first_slot")
    )


def build_dallas_bridge(citations: DataFrame) -> DataFrame:
    """Build the bridge table from ``get_latest_dallas_citations``, dropping null descriptions and adding keys."""
    keyed = citations.filter("violation_desc IS NOT NULL").withColumn(
        "violation_key", dallas.violation_key()
    )
    return keyed.select(
        star.bridge_key().alias("inspection_violation_key"),
        "inspection_fact_key",
        "violation_key",
        "violation_desc",
        "first_slot",
    )


def restaurant_sightings(chicago_rows: DataFrame, dallas_rows: DataFrame) -> DataFrame:
    """Union the restaurant attributes from every row of both feeds into a common schema."""
    common_columns = [
        "latitude",
        "longitude",
        "inspection_date AS first_inspected",
        "inspection_date AS last_inspected",
        "load_dt",
    ]
    return union_feeds(
        chicago=chicago_rows.withColumn(
            "restaurant_key", chicago.restaurant_key()
        ).selectExpr(
            "restaurant_key",
            "dba_name AS restaurant_name",
            "address",
            "zip_str AS zip",
            "risk",
            *common_columns,
        ),
        dallas=dallas_rows.withColumn(
            "restaurant_key", dallas.restaurant_key()
        ).selectExpr(
            "restaurant_key",
            "restaurant_name",
            "street_address AS address",
            "zip",
            "string(NULL) AS risk",
            *common_columns,
        ),
    )


def get_latest_restaurants(observations: DataFrame) -> DataFrame:
    """Return one row per feed and restaurant key, with the attributes and ``load_dt`` of its latest inspection.

    The result can be merged incrementally with new ``restaurant_sightings`` rows. Late-arriving older
    inspections do not overwrite newer attributes.
    """
    aggregated = observations.groupBy("restaurant_key", "feed").agg(
        *exprs(
            f"max(struct({_RESTAURANT_PRECEDENCE})) AS latest",
            "min(first_inspected) AS first_inspected",
        )
    )
    flattened = aggregated.selectExpr("*", "latest.*")
    return flattened.select(
        *(name for name in observations.columns if name in flattened.columns)
    )


def restaurants(chicago_rows: DataFrame, dallas_rows: DataFrame) -> DataFrame:
    """Return the latest record for each restaurant in either feed."""
    return get_latest_restaurants(restaurant_sightings(chicago_rows, dallas_rows))
