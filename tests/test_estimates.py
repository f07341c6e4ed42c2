"""Compare approximate aggregations with exact results."""

import math
from collections import Counter

import pytest

from starplate import plain_sql
from starplate.reports import queries
from tests.compare import as_tuples, assert_same_rows, run_sql


def test_restaurant_counts_are_within_tolerance_and_row_counts_are_exact(
    spark, either_data
):
    periods = "unnest([strftime(inspection_date, '%Y-%m'), strftime(inspection_date, '%Y'), 'all']) AS period"
    sql = f"""SELECT feed, period, count(*), count(DISTINCT restaurant_key)
              FROM (SELECT *, {periods} FROM ({plain_sql.statement("restaurant_sightings")})) GROUP BY 1, 2"""
    exact = {row[:3]: row[3] for row in as_tuples(run_sql(sql, either_data))}
    estimated = {
        row[:3]: row[3]
        for row in as_tuples(queries.approx_restaurants_inspected(spark, either_data))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=3)


def test_lag_quantiles_match_nearest_rank_percentiles(spark, either_data):
    sql = f"""SELECT feed, year(inspection_date), list(lag_days ORDER BY lag_days)
              FROM ({plain_sql.statement("landed_lags")}) WHERE inspection_date IS NOT NULL GROUP BY 1, 2"""
    expected = [
        (
            feed,
            year,
            len(lags),
            *(
                lags[math.ceil(len(lags) * percent / 100) - 1]
                for percent in (50, 90, 99, 100)
            ),
        )
        for feed, year, lags in as_tuples(run_sql(sql, either_data))
    ]
    assert_same_rows(
        queries.approx_delivery_lag_quantiles(spark, either_data), expected
    )


def test_common_violation_texts_use_half_percent_frequency_threshold(
    spark, either_data
):
    counts = Counter(
        text
        for _, text in as_tuples(
            run_sql(plain_sql.statement("unpivot_slots"), either_data)
        )
    )
    expected = [
        (text, count, counts.total())
        for text, count in counts.items()
        if count * 200 >= counts.total()
    ]
    assert_same_rows(
        queries.approx_common_violation_texts(spark, either_data), expected
    )
