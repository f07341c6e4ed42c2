"""Distinct counts, quantiles and heavy hitters computed from mergeable per-partition summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from starplate.functions.sql import exprs
from starplate.operators.cleanse import distinct_rows
from starplate.operators.reshape import unpivot_slots
from starplate.plans.dallas import RAW_SLOT_COLUMNS
from starplate.plans.star import StarSchema

# 2^14 registers give a standard error of about 0.8% in at most 16 KB.
SKETCH_BITS = 14
PERCENTILES = (50, 90, 99)
HEAVY_HITTER_DENOMINATOR = 200


def build_monthly_restaurant_sketches(star: StarSchema, bronze: DataFrame) -> DataFrame:
    """Compute the silver row count and a HyperLogLog sketch of restaurants for each inspection month."""
    rows = star.fingerprinted_rows(bronze).withColumn(
        "restaurant", xxhash64(star.restaurant_key())
    )
    silver = distinct_rows(
        rows, "restaurant", "trunc(inspection_date, 'month') AS month_start"
    )
    return silver.groupBy("month_start").agg(
        *exprs(
            "count(*) AS row_count",
            f"hll_sketch_agg(restaurant, {SKETCH_BITS}) AS sketch",
        )
    )


def estimate_restaurants_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each feed's distinct restaurants by month, by year and overall."""
    periods_expr = "explode(array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')) AS period"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("feed", "period")
        .agg(
            *exprs(
                "sum(row_count) AS row_count",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS restaurants",
            )
        )
    )


def compute_lag_quantiles(rows: DataFrame) -> DataFrame:
    """Compute the median, upper percentiles and maximum of ``lag`` per inspection year.

    Lags are whole days, so a histogram is as compact as a sketch and gives exact results.
    """
    histogram = (
        rows.filter("lag IS NOT NULL")
        .groupBy(expr("year(inspection_date) AS year"), "lag")
        .count()
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY year ORDER BY lag) AS up_to",
        "sum(count) OVER (PARTITION BY year) AS row_count",
    )
    quantile_exprs = (
        f"min(lag) FILTER (WHERE up_to * 100 >= row_count * {p}) AS lag_p{p}"
        for p in PERCENTILES
    )
    return cumulative.groupBy("year", "row_count").agg(
        *exprs(*quantile_exprs, "max(lag) AS max_lag")
    )


def find_frequent_violation_texts(dallas_bronze: DataFrame) -> DataFrame:
    """Find violation descriptions that account for at least 1 in 200 populated slots.

    The first pass finds a few hundred candidates with no false negatives. The second counts only those
    candidates, so the growing long tail of rare descriptions is never shuffled.
    """
    slots = unpivot_slots(dallas_bronze, RAW_SLOT_COLUMNS, "violation_desc")
    (candidates,) = slots.freqItems(
        ["violation_desc"], support=1 / (2 * HEAVY_HITTER_DENOMINATOR)
    ).first()
    description = col("violation_desc")
    counts = slots.groupBy(
        when(description.isin(candidates), description).alias("violation_desc")
    ).count()
    with_total = counts.withColumn("total_slots", expr("sum(count) OVER ()")).filter(
        description.isNotNull()
    )
    return with_total.filter(
        f"count * {HEAVY_HITTER_DENOMINATOR} >= total_slots"
    ).withColumnRenamed("count", "estimated_count")
