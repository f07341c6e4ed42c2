"""Transformations for the wide-format Dallas feed, from bronze to its star schema.

The feed has no inspection ID, so the natural key is restaurant, date and inspection type. As in Chicago,
lookups keep every match. The bridge joins on restaurant and month, so two inspections in the same month
share their violations; ``starplate.plans.current`` provides a bridge at inspection grain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, month, year

from starplate.functions.keys import date_key, hash_key
from starplate.functions.slots import any_matches, count_non_null
from starplate.operators.cleanse import pack_keys, project
from starplate.operators.dimensions import hashed_dimension
from starplate.operators.joins import long_tail_join, lookup
from starplate.operators.quality import at_most, matches, not_null
from starplate.operators.reshape import unpivot_slots
from starplate.plans import star
from starplate.session import materialize
from starplate.sources.feeds import DALLAS, SLOT_COUNT

RAW_SLOT_COLUMNS = [
    f"violation_description_{slot}" for slot in range(1, SLOT_COUNT + 1)
]
SLOT_COLUMNS = [f"violation_desc_{slot}" for slot in range(1, SLOT_COUNT + 1)]

# Bronze-to-silver column renames.
COLUMN_RENAMES = {
    "zip_code": "zip",
    **dict(zip(RAW_SLOT_COLUMNS, SLOT_COLUMNS)),
    "has_critical": "has_critical_flag_original",
}

# Case-insensitive keywords that mark a violation as critical.
CRITICAL_WORDS = ("urgent", "critical")

# A high score is implausible with this many violations.
IMPLAUSIBLE_CONDITION = "inspection_score >= 90 AND violation_count > 3"

# Data quality rules that a silver row must pass.
RULES = {
    "dallas_restaurant_not_null": not_null("restaurant_name"),
    "dallas_inspection_date_not_null": not_null("inspection_date"),
    "dallas_inspection_type_not_null": not_null("inspection_type"),
    "dallas_zip_not_null": not_null("zip"),
    "dallas_zip_valid": matches("zip", "^[0-9]{5}$"),
    "dallas_score_le_100": at_most("inspection_score", 100),
}

# Silver columns that describe a restaurant. They keep their names in the dimension.
RESTAURANT_ATTRIBUTES = {
    name: name
    for name in (
        "restaurant_name",
        "street_number",
        "street_name",
        "street_direction",
        "street_type",
        "street_unit",
        "street_address",
        "zip",
        "latitude",
        "longitude",
    )
}
RESTAURANT_LOOKUP = {
    name: name for name in ("restaurant_name", "street_address", "zip")
}

# Additional silver columns required by the fact table.
_VISIT_COLUMNS = (
    "inspection_date",
    "inspection_type",
    "inspection_score",
    "inspection_year",
    "inspection_month",
    "violation_count",
    "has_critical_any",
    "filename",
    "load_dt",
)

# Composite key for an inspection, since the feed has no inspection ID.
INSPECTION_KEY_COLUMNS = ["restaurant_key", "date_key", "inspection_type"]

# Keys on which the bridge joins silver rows to facts.
MONTH_JOIN_KEYS = ["restaurant_key", "year", "month"]


def restaurant_key() -> Column:
    """Return the restaurant key, a hash of name, address and ZIP code."""
    return hash_key(list(RESTAURANT_LOOKUP), "||", null_as="NA")


def fact_key() -> Column:
    """Return the inspection fact key, a hash of restaurant key, date key and inspection type."""
    return hash_key(INSPECTION_KEY_COLUMNS, "|", null_as="NA")


def violation_key() -> Column:
    """Return the violation key, a hash of the full description."""
    return hash_key(["violation_desc"])


def with_derived_keys(rows: DataFrame) -> DataFrame:
    """Derive restaurant, date and fact keys from each silver row's own values, preserving the row count."""
    with_dimension_keys = rows.withColumns(
        {"restaurant_key": restaurant_key(), "date_key": date_key("inspection_date")}
    )
    return with_dimension_keys.withColumn("inspection_fact_key", fact_key())


def standardize(bronze: DataFrame) -> DataFrame:
    """Project bronze rows to silver column names. Identical output rows are considered duplicates."""
    return project(
        bronze, {name: COLUMN_RENAMES.get(name, name) for name in DALLAS.columns}
    )


def derive(rows: DataFrame) -> DataFrame:
    """Derive ``violation_count`` and ``has_critical_any`` from the violation slots.

    ``has_critical_any`` is null rather than false when no slot matches and at least one is null.
    """
    # The single-element explode blocks predicate pushdown of count filters past the slot renames. Otherwise,
    # Spark would infer a constraint for each of the 2^25 combinations of old and new column names.
    with_count = rows.withColumn(
        "violation_count", explode(array(count_non_null(SLOT_COLUMNS)))
    )
    return with_count.withColumn(
        "has_critical_any", any_matches(SLOT_COLUMNS, CRITICAL_WORDS)
    )


def dim_restaurant(silver: DataFrame) -> DataFrame:
    """Build the restaurant dimension, with one row per distinct set of attributes.

    A change in street unit or coordinates adds a row with the same key.
    """
    return hashed_dimension(
        silver, "restaurant_key", restaurant_key(), RESTAURANT_ATTRIBUTES
    )


def dim_violation(silver: DataFrame) -> DataFrame:
    """Build the violation dimension, with one row per distinct description across all slots."""
    descriptions = unpivot_slots(silver, SLOT_COLUMNS, "violation_desc")
    return hashed_dimension(
        descriptions,
        "violation_key",
        violation_key(),
        {"violation_desc": "violation_desc"},
    )


def fact(
    silver: DataFrame, restaurants: DataFrame, dates: DataFrame, types: DataFrame
) -> DataFrame:
    """Build the inspection fact table, with one row per silver row and matching restaurant row.

    Here, ``source_file_name`` refers to the upstream export, not the delivered file.
    """
    visits = silver.selectExpr(*RESTAURANT_LOOKUP, *_VISIT_COLUMNS)
    with_restaurant = lookup(visits, restaurants, RESTAURANT_LOOKUP, ["restaurant_key"])
    keyed = star.with_type_key(star.with_date_key(with_restaurant, dates), types)
    return keyed.withColumn("inspection_fact_key", fact_key()).selectExpr(
        "inspection_fact_key",
        "restaurant_key",
        "date_key",
        "inspection_year",
        "inspection_month",
        "inspection_type_sk",
        "inspection_score",
        "violation_count",
        "has_critical_any",
        "filename AS source_file_name",
        "load_dt AS load_timestamp",
    )


def with_restaurant_month_keys(silver: DataFrame) -> DataFrame:
    """Add the bridge join keys to silver rows: the restaurant key and the year and month of ``inspection_date``."""
    return silver.withColumns(
        {
            "restaurant_key": restaurant_key(),
            "year": year("inspection_date"),
            "month": month("inspection_date"),
        }
    )


def in_declared_month(fact: DataFrame) -> DataFrame:
    """Add the source-reported year and month to facts as bridge join keys. Labels such as FY2020 become null."""
    return fact.selectExpr(
        "*",
        "try_cast(inspection_year AS INT) AS year",
        "try_cast(inspection_month AS INT) AS month",
    )


def citations(silver: DataFrame, violations: DataFrame) -> DataFrame:
    """Return one row per populated slot, with packed violation and restaurant keys and the calendar year and month."""
    slots = unpivot_slots(
        with_restaurant_month_keys(silver),
        SLOT_COLUMNS,
        "violation_desc",
        keep=MONTH_JOIN_KEYS,
    )
    keyed = long_tail_join(slots, violations, ["violation_desc"]).selectExpr(
        *MONTH_JOIN_KEYS, "violation_key", "violation_desc"
    )
    return materialize(pack_keys(keyed, "restaurant_key", "violation_key"))


def unpivot_violations(silver: DataFrame) -> DataFrame:
    """Unpivot to one row per populated slot, with its slot number and inspection columns.

    An inspection without violations keeps one row with a null description.
    """
    parent_columns = [
        "inspection_fact_key",
        "inspection_date",
        "inspection_score",
        "source_file_path",
    ]
    slots = unpivot_slots(
        with_derived_keys(silver),
        SLOT_COLUMNS,
        "violation_desc",
        keep=parent_columns,
        keep_empty=True,
    )
    return slots.withColumn(
        "is_critical", any_matches(["violation_desc"], CRITICAL_WORDS)
    )


STAR = star.StarSchema(
    feed=DALLAS,
    standardize=standardize,
    derive=derive,
    implausible=IMPLAUSIBLE_CONDITION,
    rules=RULES,
    # Dallas silver is the only table without a quality tag.
    silver_tags={},
    restaurant_key=restaurant_key,
    restaurant_attributes=RESTAURANT_ATTRIBUTES,
    restaurant_lookup=RESTAURANT_LOOKUP,
    dimensions={
        "date": star.dim_date,
        "inspection_type": star.dim_type,
        "restaurant": dim_restaurant,
        "violation": dim_violation,
    },
    fact=fact,
    citations=citations,
    linkable=in_declared_month,
    link=MONTH_JOIN_KEYS,
    gold_inputs=[*RESTAURANT_ATTRIBUTES, *_VISIT_COLUMNS, *SLOT_COLUMNS],
)
