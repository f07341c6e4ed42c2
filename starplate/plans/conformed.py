"""Conformed tables that combine the Chicago and Dallas feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from starplate.functions.sql import exprs
from starplate.operators.dimensions import with_calendar_attributes, with_sequence_key
from starplate.sources.feeds import union_feeds


def inspections(chicago_df: DataFrame, dallas_df: DataFrame) -> DataFrame:
    """Union both cities' current inspections into a common schema, without deduplicating across cities."""
    return union_feeds(
        chicago=chicago_df.selectExpr(
            "string(inspection_id) AS inspection_ref",
            "restaurant_key",
            "dba_name AS restaurant_name",
            "string(zip) AS zip",
            "inspection_date",
            "inspection_type",
            "score",
            "violation_count",
            "array_contains(severities, 'Critical') AS has_critical",
        ),
        dallas=dallas_df.selectExpr(
            "inspection_fact_key AS inspection_ref",
            "restaurant_key",
            "restaurant_name",
            "zip",
            "inspection_date",
            "inspection_type",
            "inspection_score AS score",
            "violation_count",
            "has_critical",
        ),
    )


def build_calendar(chicago_rows: DataFrame, dallas_rows: DataFrame) -> DataFrame:
    """Build a daily calendar from the first inspection to the last, flagging which cities inspected on each date.

    The unpartitioned window runs over distinct dates, so its size is bounded by the date range.
    """
    dates = union_feeds(
        chicago=chicago_rows.select("inspection_date"),
        dallas=dallas_rows.select("inspection_date"),
    )
    observed = dates.groupBy("inspection_date").agg(
        *exprs(
            "bool_or(feed = 'chicago') AS in_chicago",
            "bool_or(feed = 'dallas') AS in_dallas",
        )
    )
    gaps = observed.selectExpr(
        "*",
        "date_sub(lead(inspection_date) OVER (ORDER BY inspection_date), 1) AS gap_end",
    )
    filled = gaps.selectExpr(
        "*",
        "explode(sequence(inspection_date, coalesce(gap_end, inspection_date))) AS full_date",
    )
    return with_calendar_attributes(
        filled.selectExpr(
            "full_date",
            "extract(YEAROFWEEK FROM full_date) AS week_year",
            "weekday(full_date) + 1 AS day_of_week",
            "in_chicago AND full_date = inspection_date AS in_chicago",
            "in_dallas AND full_date = inspection_date AS in_dallas",
        )
    )


def assign_new_type_keys(
    chicago_rows: DataFrame,
    dallas_rows: DataFrame,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Assign surrogate keys to inspection types missing from ``existing_keys``.

    New keys continue from each feed's current maximum, ordered by first load time and name.
    """

    def assign_feed_keys(feed: str, rows: DataFrame) -> DataFrame:
        renamed = rows.withColumnRenamed("inspection_type", "inspection_type_name")
        types = renamed.groupBy("inspection_type_name").agg(
            F.min("load_dt").alias("first_load_dt")
        )
        max_key = lit(0)
        if existing_keys is not None:
            feed_keys = existing_keys.filter(col("feed") == feed)
            types = types.join(feed_keys, "inspection_type_name", "left_anti")
            max_key = feed_keys.agg(zeroifnull(F.max("inspection_type_sk"))).scalar()
        numbered = with_sequence_key(
            types, ["first_load_dt", "inspection_type_name"], "place"
        )
        surrogate_key = (max_key + col("place")).alias("inspection_type_sk")
        return numbered.select("inspection_type_name", surrogate_key, "first_load_dt")

    return union_feeds(
        chicago=assign_feed_keys("chicago", chicago_rows),
        dallas=assign_feed_keys("dallas", dallas_rows),
    )
