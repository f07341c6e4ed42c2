"""Transformations for Chicago's long-format feed, from bronze to star schema.

Dimension lookups keep every match. A restaurant whose risk or alias changed has multiple dimension
rows, which duplicates its facts, and a row without a licence or address produces no fact.
``starplate.audits`` measures these effects and ``starplate.plans.current`` provides tables without them.
"""

from pyspark.sql import Column, DataFrame

from starplate.functions.classify import classify_contains, map_values
from starplate.functions.keys import hash_key, row_fingerprint
from starplate.functions.sql import exprs
from starplate.operators.cleanse import FINGERPRINT, pack_keys, coalesce_cleaned
from starplate.operators.dimensions import hashed_dimension
from starplate.operators.joins import lookup
from starplate.operators.latest import top_row_per_key
from starplate.operators.quality import equals, not_null
from starplate.operators.reshape import COPIES, count_copies
from starplate.plans import star
from starplate.session import fits_broadcast, materialize
from starplate.sources.feeds import CHICAGO, LINEAGE_COLUMNS
from starplate.sources.warehouse import SILVER

# Maps each raw column to the column holding its value as cleaned upstream.
CLEANED_COLUMNS = {
    "dba_name": "new_dba_name",
    "aka_name": "new_aka_name",
    "address": "new_address",
    "city": "new_city",
}

# Data quality rules that every silver row must pass.
RULES = {
    "dba_name_not_null": not_null("dba_name"),
    "inspection_date_not_null": not_null("inspection_date"),
    "inspection_type_not_null": not_null("inspection_type"),
    "zip_not_null": not_null("zip"),
    "zip_valid_flag": equals("valid_zip", "Valid"),
    "results_not_null": not_null("results"),
}

# Scores by upper-cased inspection result. Unlisted results have no score.
PASS, CONDITIONAL_PASS, FAIL = 90, 80, 70
RESULT_SCORES = {
    "PASS": PASS,
    "PASS W/ CONDITIONS": CONDITIONAL_PASS,
    "PASS W/ CONDITION": CONDITIONAL_PASS,
    "PASS W/CONDITIONS": CONDITIONAL_PASS,
    "FAIL": FAIL,
    "NO ENTRY": 0,
}
PASSING_SCORES = (CONDITIONAL_PASS, PASS)
COMPLETED_SCORES = (FAIL, CONDITIONAL_PASS, PASS)

# Inspection type keywords in order of precedence. Each maps to the category of the same name.
CATEGORIES = ("Complaint", "Canvass", "License")

# Case-insensitive violation severity keywords in order of precedence, and the default when none match.
SEVERITIES = {"critical": "Critical", "priority": "Critical", "serious": "Serious"}
LOWEST_SEVERITY = "Minor"

# Maps silver columns to restaurant dimension columns.
RESTAURANT_ATTRIBUTES = {
    "license": "license_number",
    "dba_name": "dba_name",
    "aka_name": "aka_name",
    "facility_name": "facility_name",
    "risk": "risk_category",
    "address": "address",
    "city": "city",
    "state": "state",
    "zip": "zip_code",
    "latitude": "latitude",
    "longitude": "longitude",
}
RESTAURANT_KEY_COLUMNS = ("license", "dba_name", "address", "zip")
# The fact-to-restaurant join omits the name, even though it is part of the restaurant key.
RESTAURANT_JOIN_KEYS = {
    "license": "license_number",
    "address": "address",
    "zip": "zip_code",
}


def restaurant_key() -> Column:
    """Return the restaurant key, a hash of licence, name, address and ZIP code."""
    return hash_key(RESTAURANT_KEY_COLUMNS, "||", null_as="NA")


def fact_key() -> Column:
    """Return the fact key, a hash of inspection ID and date key. It is null if the ID is null."""
    return hash_key(["inspection_id", "date_key"], "|")


def violation_key() -> Column:
    """Return the violation key, a hash of the code that ignores the description."""
    return hash_key(["violation_code"])


def result_score() -> Column:
    """Map the inspection result to its score. Matching is case-insensitive but whitespace-sensitive."""
    return map_values("upper(results)", RESULT_SCORES)


def inspection_category(type_column: str) -> Column:
    """Return the first category that the inspection type name contains, or "Other"."""
    return classify_contains(
        type_column, {keyword: keyword for keyword in CATEGORIES}, "Other"
    )


def severity(description_column: str = "violation_description") -> Column:
    """Classify severity from the description. Keywords match as substrings, so "non-critical" is also critical."""
    return classify_contains(
        f"lower({description_column})", SEVERITIES, LOWEST_SEVERITY
    )


def standardize(bronze: DataFrame) -> DataFrame:
    """Replace raw bronze values with their cleaned versions. Rows that are identical afterwards are duplicates."""
    return coalesce_cleaned(bronze, CLEANED_COLUMNS)


def derive(rows: DataFrame) -> DataFrame:
    """Add a string ZIP code column after the numeric one, and append the result score."""
    columns = rows.columns
    columns.insert(
        [name.lower() for name in columns].index("zip") + 1,
        "CAST(zip AS STRING) AS zip_str",
    )
    return rows.selectExpr(*columns).withColumn(
        "violation_score_chicago", result_score()
    )


def deduplicate_across_files(bronze: DataFrame) -> DataFrame:
    """Deduplicate valid records, ignoring lineage columns, and add first and last load times and a source file count.

    Counting distinct files takes two shuffles. These use fingerprints, so full records are shuffled only once.
    """
    valid_df = STAR.valid_rows(bronze)
    data_columns = [name for name in valid_df.columns if name not in LINEAGE_COLUMNS]
    valid_df = valid_df.withColumn(FINGERPRINT, row_fingerprint(data_columns))
    load_stats = valid_df.groupBy(FINGERPRINT).agg(
        *exprs(
            "min(load_dt) AS first_load_dt",
            "count(DISTINCT source_file_path) AS file_count",
        )
    )
    latest = top_row_per_key(valid_df, [FINGERPRINT], ["load_dt"]).join(
        load_stats, FINGERPRINT
    )
    return latest.selectExpr(
        *data_columns, "first_load_dt", "load_dt AS last_load_dt", "file_count"
    )


def dim_type(silver: DataFrame) -> DataFrame:
    """Build the inspection type dimension, with surrogate keys in name order and a category for each type."""
    return star.dim_type(silver).withColumn(
        "inspection_category", inspection_category("inspection_type_name")
    )


def dim_restaurant(silver: DataFrame) -> DataFrame:
    """Build the restaurant dimension, with one row per distinct combination of attributes.

    A change in risk, alias or coordinates adds a row with the same key.
    """
    return hashed_dimension(
        silver, "restaurant_key", restaurant_key(), RESTAURANT_ATTRIBUTES
    )


def dim_violation(silver: DataFrame) -> DataFrame:
    """Build the violation dimension, with one row per code and description. The key covers only the code."""
    attributes = {name: name for name in ("violation_code", "violation_description")}
    coded_violations = silver.filter("violation_code IS NOT NULL")
    dimension = hashed_dimension(
        coded_violations, "violation_key", violation_key(), attributes
    )
    return dimension.withColumn("severity_level", severity())


def fact(
    silver: DataFrame, restaurants: DataFrame, dates: DataFrame, types: DataFrame
) -> DataFrame:
    """Build the inspection fact table, with one row per silver row and matching restaurant dimension row."""
    inspections = silver.selectExpr(
        *RESTAURANT_JOIN_KEYS,
        "inspection_id",
        "inspection_date",
        "inspection_type",
        "results",
        "risk",
        "load_dt",
    )
    with_restaurant_key = lookup(
        inspections, restaurants, RESTAURANT_JOIN_KEYS, ["restaurant_key"]
    )
    with_dimension_keys = star.with_type_key(
        star.with_date_key(with_restaurant_key, dates), types
    )
    return with_dimension_keys.withColumn("inspection_fact_key", fact_key()).selectExpr(
        "inspection_fact_key",
        "restaurant_key",
        "date_key",
        "inspection_id",
        "inspection_date",
        "inspection_type_sk",
        "results AS inspection_result",
        "risk AS risk_category",
        "zip AS zip_code",
        "address",
        "load_dt AS load_timestamp",
    )


def citations(silver: DataFrame, violations: DataFrame) -> DataFrame:
    """Return each silver row that has a violation code, with its packed violation key.

    ``copies`` is the number of descriptions for that code in the violation dimension.
    """
    citation_rows = silver.selectExpr(
        "inspection_id", "violation_code", "violation_description"
    )
    code_counts = materialize(
        count_copies(
            pack_keys(violations, "violation_key"), ["violation_code", "violation_key"]
        )
    )
    joined = lookup(
        citation_rows,
        code_counts,
        {"violation_code": "violation_code"},
        ["violation_key", COPIES],
    )
    joined = joined.selectExpr(
        "inspection_id",
        "violation_key",
        "violation_code",
        "violation_description",
        COPIES,
    )
    return joined if fits_broadcast(code_counts) else materialize(joined)


STAR = star.StarSchema(
    feed=CHICAGO,
    standardize=standardize,
    derive=derive,
    implausible="false",
    rules=RULES,
    silver_tags=SILVER,
    restaurant_key=restaurant_key,
    restaurant_attributes=RESTAURANT_ATTRIBUTES,
    restaurant_lookup=RESTAURANT_JOIN_KEYS,
    dimensions={
        "date": star.dim_date,
        "inspection_type": dim_type,
        "restaurant": dim_restaurant,
        "violation": dim_violation,
    },
    fact=fact,
    citations=citations,
    linkable=lambda facts: facts,
    link=["inspection_id"],
    gold_inputs=[
        *RESTAURANT_ATTRIBUTES,
        "inspection_id",
        "inspection_date",
        "inspection_type",
        "results",
        "violation_code",
        "violation_description",
        "load_dt",
    ],
)
