"""Entry points that train and apply each model on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starplate.models import crosswalk, forecast, outcomes, segments
from starplate.plans import views

# Models are trained on inspections before this date and applied to the rest.
HELD_OUT_FROM = date(2024, 1, 1)


def predict_chicago_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each held-out Chicago inspection, so that visits can be prioritised."""
    return outcomes.predict_failure_probabilities(
        views.chicago_inspections(spark, data_dir), HELD_OUT_FROM
    )


def predict_dallas_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the score of each held-out Dallas inspection from the restaurant's history."""
    return outcomes.predict_scores(
        views.dallas_inspections(spark, data_dir), HELD_OUT_FROM
    )


def chicago_violation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Chicago businesses into eight segments by the types of violations they are cited for."""
    return segments.segment_by_violations(views.chicago_inspections(spark, data_dir))


def forecast_inspection_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly inspection counts per ZIP code for the held-out year."""
    return forecast.forecast_monthly_volume(
        views.read_all_inspections(spark, data_dir), HELD_OUT_FROM.year
    )


def violation_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conformed violation dimension for both cities, matching Dallas descriptions to Chicago codes."""
    return crosswalk.build_violation_crosswalk(
        views.read_chicago_rows(spark, data_dir),
        views.read_dallas_rows(spark, data_dir),
    )
