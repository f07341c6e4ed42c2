"""Proposed repairs for invalid ZIP codes and coordinates, inferred from other rows for the same location."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from starplate.functions.sql import exprs, literal
from starplate.functions.text import normalize_name
from starplate.operators.joins import skew_join
from starplate.operators.latest import top_row_per_key
from starplate.operators.quality import expect_or_drop, passes_all
from starplate.plans import chicago, dallas
from starplate.plans.star import StarSchema
from starplate.session import materialize
from starplate.sources.feeds import union_feeds

# Matches a five-digit ZIP or ZIP+4 code, with optional surrounding whitespace.
_ZIP_PATTERN = r"\A\s*([0-9]{5})(?:-[0-9]{4})?\s*\z"
# Per feed: the expression that derives the silver address from bronze, and the bronze ZIP column.
_RAW_ADDRESS_AND_ZIP = {
    "chicago": ("coalesce(new_address, address)", "zip"),
    "dallas": ("street_address", "zip_code"),
}


def in_contiguous_us(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Return a SQL predicate for the contiguous US bounding box. It excludes null, zero and swapped coordinates."""
    return f"{latitude} BETWEEN 24 AND 50 AND {longitude} BETWEEN -125 AND -66"


def infer_zip_repairs(chicago_bronze: DataFrame, dallas_bronze: DataFrame) -> DataFrame:
    """Infer a ``repaired_zip`` for each address and ``delivered_zip`` whose rows fail only ZIP code rules.

    Use the five delivered digits if they appear in the feed's valid rows (``own_digits``). Otherwise, use
    the address's ZIP code if its valid rows agree on one (``same_address``). If neither applies, it stays null.
    Where ``set_valid_flag`` is true, rows also need ``valid_zip`` set, which may be the only change required.
    """
    zip_summary = materialize(
        union_feeds(
            chicago=_summarize_source_zips(
                chicago.STAR,
                chicago_bronze,
                "address",
                {"zip_not_null", "zip_valid_flag"},
            ),
            dallas=_summarize_source_zips(
                dallas.STAR,
                dallas_bronze,
                "street_address",
                {"dallas_zip_not_null", "dallas_zip_valid"},
            ),
        )
    )
    valid_zips = zip_summary.filter("accepted AND digits IS NOT NULL")
    known_zips = valid_zips.selectExpr(
        "feed", "digits", "digits AS own_digits"
    ).distinct()
    zip_by_address = valid_zips.groupBy("feed", "address").agg(
        expr("CASE WHEN min(digits) = max(digits) THEN min(digits) END AS same_address")
    )
    candidates = skew_join(
        zip_summary.filter("NOT accepted"), known_zips, ["feed", "digits"], "left"
    )
    return skew_join(
        candidates, zip_by_address, ["feed", "address"], "left"
    ).selectExpr(
        "feed",
        "address",
        "delivered_zip",
        "coalesce(own_digits, same_address) AS repaired_zip",
        f"{_first_non_null_name_sql('own_digits', 'same_address')} AS evidence",
        "landed_rows",
        "flagged AND repaired_zip IS NOT NULL AS set_valid_flag",
    )


def with_repaired_zips(
    star: StarSchema, bronze: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Apply ``repairs`` from ``infer_zip_repairs`` to a feed's bronze rows so they can be reprocessed into silver."""
    address_expr, zip_column = _RAW_ADDRESS_AND_ZIP[star.feed.name]
    feed_repairs = repairs.filter(
        (col("feed") == star.feed.name) & col("repaired_zip").isNotNull()
    )
    repair_lookup = feed_repairs.selectExpr(
        "struct(address, delivered_zip) AS place", "repaired_zip", "set_valid_flag"
    )
    keyed = bronze.withColumn(
        "place",
        expr(
            f"struct({address_expr} AS address, string({zip_column}) AS delivered_zip)"
        ),
    )
    updates = {
        zip_column: coalesce(
            col("repaired_zip").cast(star.feed.columns[zip_column]), zip_column
        )
    }
    if "valid_zip" in bronze.columns:
        updates["valid_zip"] = expr("if(set_valid_flag, 'Valid', valid_zip)")
    return (
        skew_join(keyed, materialize(repair_lookup), ["place"], "left")
        .withColumns(updates)
        .select(*bronze.columns)
    )


def _summarize_source_zips(
    star: StarSchema, bronze: DataFrame, address_column: str, zip_rules: Collection[str]
) -> DataFrame:
    """Count otherwise valid rows per address and ZIP code, flagging whether they pass the ZIP code rules."""
    non_zip_rules = {
        name: condition
        for name, condition in star.all_tests.items()
        if name not in zip_rules
    }
    rows = expect_or_drop(
        star.derive(star.standardize(bronze)), non_zip_rules
    ).selectExpr(
        f"{address_column} AS address",
        "string(zip) AS delivered_zip",
        f"({passes_all(star.rules)}) IS TRUE AS accepted",
        f"({star.rules.get('zip_valid_flag', 'true')}) IS NOT TRUE AS flagged",
    )
    digits_expr = (
        f"nullif(regexp_extract(delivered_zip, {literal(_ZIP_PATTERN)}), '') AS digits"
    )
    grouped = rows.groupBy("address", "delivered_zip", "accepted")
    return grouped.agg(
        *exprs("count(*) AS landed_rows", "bool_or(flagged) AS flagged", digits_expr)
    )


def resolve_positions(observations: DataFrame) -> DataFrame:
    """Resolve coordinates for each restaurant in ``restaurant_sightings``, recording the method in ``evidence``.

    Use the restaurant's latest valid coordinates, either as ``reported`` or ``swapped`` back into order.
    Otherwise, impute the centroid of the restaurants at the ``same_address``, falling back to the ``same_zip``.
    """
    position_expr = f"""CASE WHEN {in_contiguous_us()} THEN struct(latitude, longitude, 'reported' AS evidence)
                   WHEN {in_contiguous_us("longitude", "latitude")}
                   THEN struct(longitude AS latitude, latitude AS longitude, 'swapped' AS evidence) END AS own"""
    candidates = observations.selectExpr(
        "*", position_expr, "own IS NOT NULL AS usable"
    )
    precedence = ["usable", "last_inspected", "load_dt", "own", "address", "zip"]
    latest = top_row_per_key(
        candidates, ["restaurant_key", "feed"], precedence
    ).withColumn("place", normalize_name("address"))
    restaurants = materialize(
        latest.select("feed", "restaurant_key", "zip", "place", "own")
    )

    with_position = restaurants.filter("own IS NOT NULL")
    missing_position = restaurants.filter("own IS NULL")
    # Average integer microdegrees so the result does not depend on summation order.
    centroid = struct(
        *(
            expr(f"avg(floor(own.{name} * 1e6)) / 1e6 AS {name}")
            for name in ("latitude", "longitude")
        )
    )
    for evidence, join_keys in (
        ("same_address", ["feed", "zip", "place"]),
        ("same_zip", ["feed", "zip"]),
    ):
        missing_position = skew_join(
            missing_position,
            with_position.groupBy(*join_keys).agg(centroid.alias(evidence)),
            join_keys,
            "left",
        )
    imputed = missing_position.selectExpr(
        "feed",
        "restaurant_key",
        "coalesce(same_address, same_zip).latitude",
        "coalesce(same_address, same_zip).longitude",
        _first_non_null_name_sql("same_address", "same_zip"),
    )
    return with_position.select("feed", "restaurant_key", "own.*").union(imputed)


def _first_non_null_name_sql(*columns: str) -> str:
    """Return a SQL expression for the name of the first non-null column."""
    return f"CASE {' '.join(f'WHEN {name} IS NOT NULL THEN {literal(name)}' for name in columns)} END"
