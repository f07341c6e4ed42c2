"""Tests for models on held-out data and on small synthetic feeds with known results."""

import random
from datetime import date, timedelta
from itertools import product

import numpy
import pandas
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starplate import plain_sql
from starplate.models import outcomes, queries, segments
from starplate.plans import chicago, views
from tests.compare import as_tuples, assert_same_rows, run_sql
from tests.rows import chicago_row, dallas_row, table, write_data_folder


@pytest.fixture
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def medium_data(data_root):
    return str(data_root / "sf0.01")


def to_pandas(df) -> pandas.DataFrame:
    return df.toArrow().to_pandas()


def run_reference_sql(name: str, data_dir: str) -> pandas.DataFrame:
    return run_sql(plain_sql.statement(name), data_dir).to_pandas()


def test_failure_model_auc_and_calibration_on_held_out_year(spark, large_data):
    scored = to_pandas(queries.predict_chicago_failure(spark, large_data))
    failures = scored.failed.sum()
    passes = (~scored.failed).sum()
    auc = (
        scored.fail_probability.rank()[scored.failed].mean() - (failures + 1) / 2
    ) / passes
    assert auc >= 0.62
    assert scored.fail_probability.mean() == pytest.approx(
        scored.failed.mean(), abs=0.05
    )


def test_score_model_distinguishes_low_scoring_restaurants(spark, tmp_path):
    inspections = [
        dallas_row(
            restaurant_name=f"{score} {number}",
            inspection_score=score,
            inspection_date=date(year, month, 1),
        )
        for score in (20, 55, 85)
        for number in range(5)
        for year in range(2019, 2025)
        for month in (1, 5, 9)
    ]
    scored = to_pandas(
        queries.predict_dallas_score(
            spark, write_data_folder(tmp_path, dallas=inspections)
        )
    )
    assert list(scored.predicted_score) == pytest.approx(
        list(scored.inspection_score), abs=5
    )


def test_history_features_use_only_prior_dates(spark):
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 11)
    visits = [
        (7, first_date, 1.0, 3),
        (7, first_date, 0.0, 1),
        (7, second_date, 1.0, 5),
        (7, second_date, 1.0, 2),
    ]
    visits += [(None, first_date, 1.0, 9), (None, second_date, 1.0, 9)]
    result_df = outcomes.with_history_features(
        table(
            spark,
            visits,
            license="int",
            inspection_date="date",
            outcome="double",
            violations="int",
        ),
        "license",
    )
    features_df = result_df.select(
        "prior_visits", "prior_total", "prior_violations", "last_outcome", "days_since"
    )
    assert_same_rows(
        features_df, [(0, 0.0, 0, None, None)] * 4 + [(2, 1.0, 4, 0.5, 10)] * 2
    )


def test_predictions_have_no_same_day_leakage(spark, awkward_data):
    original_df = views.chicago_inspections(spark, awkward_data)
    is_last_day = (
        col("inspection_date") == original_df.agg(F.max("inspection_date")).first()[0]
    )
    modified_df = original_df.withColumns(
        {
            "failed": col("failed") != is_last_day,
            "violation_count": when(is_last_day, 9).otherwise(col("violation_count")),
        }
    )
    before, after = (
        to_pandas(
            outcomes.predict_failure_probabilities(df, queries.HELD_OUT_FROM)
        ).sort_values("inspection_id")
        for df in (original_df, modified_df)
    )
    assert list(before.failed) != list(after.failed)
    assert list(before.fail_probability) == pytest.approx(list(after.fail_probability))


def test_groups_with_only_rare_codes_form_separate_segments(spark):
    codes = [[f"common {n}" for n in range(600)]] * 20 + [
        [f"{prefix} {n}" for n in range(5)] for prefix in "yz" * 6
    ]
    inspections_df = spark.createDataFrame(
        enumerate(codes), "license bigint, codes array<string>"
    )
    assignments = to_pandas(segments.segment_by_violations(inspections_df))
    assert (
        assignments.segment.nunique() == 3
        and assignments.distance.max() == pytest.approx(0)
    )


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, medium_data):
    sql = f"""SELECT feed, zip, date_trunc('month', inspection_date)::DATE, count(*)
              FROM ({plain_sql.statement("inspections_conformed")}) GROUP BY 1, 2, 3"""
    counts = {row[:3]: row[3] for row in as_tuples(run_sql(sql, medium_data))}
    series_keys = {
        (feed, zip_code) for feed, zip_code, month in counts if month.year < 2024
    }
    grid = [
        (*series_key, date(2024, month, 1))
        for series_key in series_keys
        for month in range(1, 13)
    ]

    rows = as_tuples(queries.forecast_inspection_volume(spark, medium_data))
    assert_same_rows(
        [row[:4] for row in rows], [(*key, counts.get(key, 0)) for key in grid]
    )
    baseline_error = sum(
        abs(actual - counts.get((feed, zip_code, month.replace(year=2023)), 0))
        for feed, zip_code, month, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows) <= baseline_error
    )


@pytest.mark.parametrize("months_of_history", [3, 30])
def test_constant_history_gives_constant_forecast_despite_held_out_spike(
    spark, tmp_path, months_of_history
):
    dates = [
        date(2023 - lag // 12, 12 - lag % 12, day)
        for lag in range(months_of_history)
        for day in (5, 6)
    ]
    dates += [date(2024, 3, 1) + timedelta(day) for day in range(20)]
    data_dir = write_data_folder(
        tmp_path, dallas=[dallas_row(inspection_date=day) for day in dates]
    )
    assert list(
        to_pandas(queries.forecast_inspection_volume(spark, data_dir)).forecast
    ) == pytest.approx([2] * 12)


def test_crosswalk_maps_dallas_texts_to_codes_with_same_subject(spark, medium_data):
    matched = to_pandas(queries.violation_crosswalk(spark, medium_data))
    for feed in ("chicago", "dallas"):
        keys = set(
            run_reference_sql(f"dim_{feed}_violation", medium_data).violation_key
        )
        assert sorted(matched.violation_key[matched.feed == feed]) == sorted(keys)
    subject_pattern = r"^\*\S+ (?:URGENT |\S*CRITICAL: )?(\S.*?) IS "
    subjects = (
        matched.violation_text.str.upper().str.extract(subject_pattern)[0].dropna()
    )
    subject_matches = [
        subject in (matched.conformed_description[index] or "")
        for index, subject in subjects.items()
    ]
    assert len(subject_matches) > 256 and numpy.mean(subject_matches) >= 0.95


def test_crosswalk_leaves_unrelated_text_unmatched(spark, tmp_path):
    descriptions = {
        "07": "DRAIN BLOCKED",
        "7": "DRAIN BLOCKED",
        "8": "FLIES SEEN",
        "9": None,
    }
    data_dir = write_data_folder(
        tmp_path,
        [
            chicago_row(violation_code=code, violation_description=text)
            for code, text in descriptions.items()
        ],
        [dallas_row("the drain is blocked", "music too loud", "")],
    )
    crosswalk_df = queries.violation_crosswalk(spark, data_dir)
    dallas_df = crosswalk_df.where("feed = 'dallas'").select(
        "violation_text", "conformed_code"
    )
    assert_same_rows(
        dallas_df, [("the drain is blocked", "7"), ("music too loud", None), ("", None)]
    )
