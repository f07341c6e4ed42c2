"""Predict inspection outcomes using only the data available before each inspection."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, log1p, zeroifnull

from starplate.functions.sql import exprs
from starplate.operators.joins import skew_join
from starplate.plans.chicago import COMPLETED_SCORES
from starplate.session import materialize

# Smoothing strength: at this many inspections, a group's own mean and the global mean have equal weight.
PRIOR_INSPECTIONS = 4
MAX_SCORE = 100

# Log-transform the count so that one data entry error cannot dominate a business's history.
_VIOLATIONS = "log1p(violation_count) AS violations"


def predict_failure_probabilities(inspections_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict failure probabilities for completed Chicago inspections from ``cutoff`` on, using logistic regression."""
    output_cols = ["inspection_id", "inspection_date", "failed"]
    categorical_cols = ["inspection_type", "risk"]
    completed_df = inspections_df.filter(f"score IN {COMPLETED_SCORES}")
    df = completed_df.selectExpr(
        *output_cols,
        *categorical_cols,
        "license",
        _VIOLATIONS,
        "double(failed) AS outcome",
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="outcome", regParam=1e-3, maxIter=8, tol=1e-3
    )
    scored_df = predict(
        df, "license", categorical_cols, estimator, cutoff, untrained=0.5
    )
    return scored_df.selectExpr(*output_cols, "prediction AS fail_probability")


def predict_scores(inspections_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict the score of each Dallas inspection from ``cutoff`` on, using linear regression.

    Huber loss makes the fit robust to a few mistyped scores without modifying the data.
    """
    output_cols = ["inspection_fact_key", "inspection_date", "inspection_score"]
    categorical_cols = ["inspection_type"]
    outcome = "double(inspection_score) AS outcome"
    df = inspections_df.selectExpr(
        *output_cols, *categorical_cols, "restaurant_key", _VIOLATIONS, outcome
    )
    estimator = LinearRegression(
        loss="huber", epsilon=2.0, labelCol="outcome", maxIter=60, tol=1e-6
    )
    scored_df = predict(
        df, "restaurant_key", categorical_cols, estimator, cutoff, untrained=MAX_SCORE
    )
    return scored_df.selectExpr(
        *output_cols, f"least(prediction, {MAX_SCORE}) AS predicted_score"
    )


def predict(
    df: DataFrame,
    key_col: str,
    categorical_cols: Sequence[str],
    estimator: Estimator,
    cutoff: date,
    untrained: float,
) -> DataFrame:
    """Fit ``outcome`` on the rows dated before ``cutoff`` and return the remaining rows with a ``prediction``.

    Categorical columns are target-encoded on the training set, so the model has few features regardless of
    cardinality and the solver needs few iterations regardless of row count. If the training outcome is
    constant, that value is predicted. If there are no training outcomes, ``untrained`` is used.
    """
    is_train = col("inspection_date") < cutoff
    df = materialize(df)
    train_df = df.filter(is_train)
    mean, mean_violations, has_variance = train_df.selectExpr(
        "avg(outcome)", "avg(violations)", "min(outcome) < max(outcome)"
    ).first()
    if not has_variance:
        return df.filter(~is_train).withColumn(
            "prediction", lit(float(untrained if mean is None else mean))
        )

    features_df = with_history_features(df, key_col)
    for col_name in categorical_cols:
        effect = _smoothed_mean_offset(F.sum("outcome"), F.count("*"), mean).alias(
            f"{col_name}_effect"
        )
        features_df = skew_join(
            features_df,
            materialize(train_df.groupBy(col_name).agg(effect)),
            [col_name],
            "left",
        )
    features = [
        _smoothed_mean_offset(col("prior_total"), col("prior_visits"), mean),
        _smoothed_mean_offset(
            col("prior_violations"), col("prior_visits"), mean_violations
        ),
        col("last_outcome") - mean,
        log1p("prior_visits"),
        log("days_since"),
        *(col(f"{col_name}_effect") for col_name in categorical_cols),
    ]
    features_df = materialize(
        features_df.select(
            *df.columns, array(*map(zeroifnull, features)).alias("features")
        )
    )
    vectors_df = features_df.withColumn("features", array_to_vector("features"))
    return estimator.fit(vectors_df.filter(is_train)).transform(
        vectors_df.filter(~is_train)
    )


def _smoothed_mean_offset(total: Column, count: Column, global_mean: float) -> Column:
    """Return the group mean minus the global mean, shrunk towards zero for small groups."""
    return (total - count * global_mean) / (count + PRIOR_INSPECTIONS)


def with_history_features(df: DataFrame, key_col: str) -> DataFrame:
    """Add features from each business's ``outcome`` and ``violations`` on strictly earlier dates.

    Rows are pre-aggregated so that the window processes one row per business per day.
    """
    join_keys = [key_col, "inspection_date"]
    daily_df = (
        df.filter(f"{key_col} IS NOT NULL")
        .groupBy(*join_keys)
        .agg(
            *exprs(
                "count(*) AS visits",
                "sum(outcome) AS total",
                "sum(violations) AS violations",
            )
        )
    )
    window_spec = f"PARTITION BY {key_col} ORDER BY inspection_date"
    over_prior_days = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    history_df = daily_df.selectExpr(
        *join_keys,
        *(
            f"sum({name}) {over_prior_days} AS prior_{name}"
            for name in ("visits", "total", "violations")
        ),
        f"lag(total / visits) OVER ({window_spec}) AS last_outcome",
        f"datediff(inspection_date, lag(inspection_date) OVER ({window_spec})) AS days_since",
    )
    joined_df = skew_join(df, history_df, join_keys, "left")
    return joined_df.fillna(0, ["prior_visits", "prior_total", "prior_violations"])
