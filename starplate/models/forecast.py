"""Forecast a year's monthly inspection volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starplate.functions.sql import exprs
from starplate.session import materialize

# Exponential decay factor applied for each additional year in the past.
YEARLY_DECAY = 0.7


def forecast_monthly_volume(inspections: DataFrame, year: int) -> DataFrame:
    """Return monthly ``forecast`` and ``actual`` counts for ``year``, per feed and ZIP code seen in earlier years.

    A single ZIP code has too little data to estimate seasonality, so the forecast is the feed's average volume
    for that calendar month times the ZIP code's share of the feed. Both are weighted towards recent years.
    """
    months = inspections.filter(f"year(inspection_date) <= {year}").selectExpr(
        "feed",
        "zip",
        f"{year} - year(inspection_date) AS years_back",
        "month(inspection_date) AS month",
    )
    counts = materialize(months.groupBy(*months.columns).count())
    history = counts.filter("years_back > 0").selectExpr(
        "*", f"count * pow({YEARLY_DECAY}, years_back - 1) AS weighted"
    )

    month_totals = history.groupBy("feed", "month").agg(
        expr("sum(weighted) AS in_month")
    )
    feed_totals = history.groupBy("feed").agg(
        *exprs(
            "sum(weighted) AS in_feed", "max(years_back * 12 - month) AS months_back"
        )
    )
    zip_totals = history.groupBy("feed", "zip").agg(expr("sum(weighted) AS in_zip"))
    month_spine = zip_totals.join(feed_totals, "feed").selectExpr(
        "*", "explode(sequence(1, 12)) AS month"
    )

    # Sum of the decay weights (a geometric series) over the years in which the feed covered that month.
    weight_sum = f"(1 - pow({YEARLY_DECAY}, (months_back + month) DIV 12)) / (1 - {YEARLY_DECAY})"
    # A feed with less than a year of history is missing some months. Fall back to its monthly mean for those.
    baseline = f"coalesce(try_divide(coalesce(in_month, 0), {weight_sum}), in_feed / (months_back + 1))"
    actuals = counts.filter("years_back = 0")
    return (
        month_spine.join(month_totals, ["feed", "month"], "left")
        .join(actuals, ["feed", "zip", "month"], "left")
        .selectExpr(
            "feed",
            "zip",
            f"make_date({year}, month, 1) AS month_start",
            "coalesce(count, 0) AS actual",
            f"coalesce({baseline} * try_divide(in_zip, in_feed), 0) AS forecast",
        )
    )
