"""Tests for data repairs and monitors, using small synthetic feeds with injected errors."""

from datetime import UTC, date, datetime, timedelta

import pytest

from starplate.audits.rows import unusual_loads
from starplate.operators.profile import value_drift
from starplate.plans import chicago, current, dallas, repairs
from starplate.reports.sequences import compute_time_to_pass
from starplate.session import materialize
from starplate.sources.feeds import CHICAGO, DALLAS
from tests.compare import as_tuples, assert_same_rows
from tests.rows import bronze, chicago_row, dallas_row, file_lineage, table


def test_zip_repair_requires_unambiguous_evidence(spark):
    chicago_rows = [
        chicago_row(),
        chicago_row(valid_zip="valid"),
        chicago_row(zip=None, results=None),
    ]
    dallas_rows = [
        dallas_row(zip_code=code) for code in ("75201", "75201-1234", "99999 ", None)
    ]
    dallas_rows += [
        dallas_row(street_address="9 TWO ZIPS RD", zip_code=code)
        for code in ("75201", "75202", "7520")
    ]
    repairs_df = repairs.infer_zip_repairs(
        bronze(spark, CHICAGO, chicago_rows), bronze(spark, DALLAS, dallas_rows)
    )
    assert_same_rows(
        repairs_df.select("delivered_zip", "repaired_zip", "evidence"),
        [
            ("60601", "60601", "own_digits"),
            ("75201-1234", "75201", "own_digits"),
            ("99999 ", "75201", "same_address"),
            (None, "75201", "same_address"),
            ("7520", None, None),
        ],
    )


def test_zip_repairs_recover_reported_row_count(spark, either_data):
    bronze_dfs = [feed.inspections(spark, either_data) for feed in (CHICAGO, DALLAS)]
    repairs_df = materialize(repairs.infer_zip_repairs(*bronze_dfs))
    expected = dict(
        as_tuples(
            repairs_df.filter("repaired_zip IS NOT NULL")
            .groupBy("feed")
            .sum("landed_rows")
        )
    )
    for star, bronze_df in zip((chicago.STAR, dallas.STAR), bronze_dfs):
        repaired_df = repairs.with_repaired_zips(star, bronze_df, repairs_df)
        assert (
            repaired_df.dtypes == bronze_df.dtypes
            and repaired_df.count() == bronze_df.count()
        )
        assert (
            star.valid_rows(repaired_df).count() - star.valid_rows(bronze_df).count()
            == expected[star.feed.name]
        )


def test_resolve_positions_uses_most_specific_evidence(spark):
    rows = [
        chicago_row(dba_name="REPORTED", latitude=41.0, longitude=-87.0),
        chicago_row(
            dba_name="REPORTED",
            latitude=0.0,
            longitude=0.0,
            inspection_date=date(2024, 1, 1),
        ),
        chicago_row(
            dba_name="SWAPPED", address="2 OAK ST", latitude=-88.0, longitude=42.0
        ),
        chicago_row(dba_name="NEXT DOOR", address="1  main st"),
        chicago_row(dba_name="SAME AREA", address=None),
        chicago_row(dba_name="ELSEWHERE", zip=60699),
    ]
    observations_df = current.restaurant_sightings(
        chicago.STAR.valid_rows(bronze(spark, CHICAGO, rows)),
        dallas.STAR.valid_rows(bronze(spark, DALLAS, [])),
    )
    assert_same_rows(
        repairs.resolve_positions(observations_df).select(
            "latitude", "longitude", "evidence"
        ),
        [
            (41.0, -87.0, "reported"),
            (42.0, -88.0, "swapped"),
            (41.0, -87.0, "same_address"),
            (41.5, -87.5, "same_zip"),
            (None, None, None),
        ],
    )


def test_only_anomalous_loads_raise_alerts(spark):
    start = datetime(2024, 1, 1, tzinfo=UTC)
    daily_counts = [(5, 0)] + [(40, 1)] * 8 + [(10, 0), (40, 1), (90, 2), (25, 15)]
    rows = [
        chicago_row(zip=code, **file_lineage(at=start + timedelta(days=day)))
        for day, (valid_count, rejected_count) in enumerate(daily_counts)
        for code in [60601] * valid_count + [None] * rejected_count
    ]
    alerts_df = unusual_loads(chicago.STAR, bronze(spark, CHICAGO, rows)).selectExpr(
        "day(load_date)", "explode(alerts)"
    )
    assert_same_rows(
        alerts_df, [(10, "volume_down"), (12, "volume_up"), (13, "rejections_up")]
    )


def test_load_gap_raises_alert_but_weekend_does_not(spark):
    monday = datetime(2024, 1, 1, tzinfo=UTC)
    days = [day for day in range(70) if day % 7 < 5 and not 21 <= day < 49]
    bronze_df = bronze(
        spark,
        CHICAGO,
        [chicago_row(**file_lineage(at=monday + timedelta(days=day))) for day in days],
    )
    alerts_df = unusual_loads(chicago.STAR, bronze_df).selectExpr(
        "load_date", "days_waited", "explode(alerts)"
    )
    assert_same_rows(alerts_df, [(date(2024, 2, 19), 31, "after_gap")])


def test_value_drift_measures_distribution_shift(spark):
    values = {
        1: ["a", "b"],
        2: ["a", "a", "b", "b"],
        3: ["a", "a", "a", None],
        4: ["c"],
        6: ["c"],
    }
    df = table(
        spark,
        [(year, value) for year in values for value in values[year]],
        year="int",
        kind="string",
    )
    assert_same_rows(
        value_drift(df, ["kind"], "year").select(
            "year", "new_values", "lost_values", "shift"
        ),
        [
            (1, None, None, None),
            (2, 0, 0, 0.0),
            (3, 1, 1, 0.5),
            (4, 1, 2, 1.0),
            (6, None, None, None),
        ],
    )


def test_time_to_pass_right_censors_unresolved_failures(spark):
    inspections = [
        (1, 1, "Fail"),
        (1, 3, "Pass"),
        (2, 1, "Fail"),
        (2, 21, "Pass"),
        (3, 1, "Fail"),
        (4, 16, "Fail"),
    ]
    rows = [
        chicago_row(
            inspection_id=i,
            license=license,
            inspection_date=date(2021, 1, day),
            results=result,
        )
        for i, (license, day, result) in enumerate(inspections)
    ]
    curve_df = compute_time_to_pass(
        current.get_latest_chicago_visits(
            chicago.STAR.valid_rows(bronze(spark, CHICAGO, rows))
        )
    )
    assert dict(
        as_tuples(curve_df.select("days", "unresolved_share"))
    ) == pytest.approx({2: 3 / 4, 5: 3 / 4, 20: 3 / 8})
