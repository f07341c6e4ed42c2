"""Empirical-Bayes shrinkage of failure rates under a beta-binomial model, in SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Bounds on the prior weight in pseudo-observations, so observed data always contributes and can outweigh the prior.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2, 200


def overall_rate(groups: DataFrame) -> Column:
    """Return the pooled failure rate of all ``groups``, kept strictly between 0 and 1 by the Jeffreys prior."""
    return groups.selectExpr(
        "(coalesce(sum(failures), 0) + 0.5D) / (coalesce(sum(trials), 0) + 1)"
    ).scalar()


def with_posterior_rate(groups: DataFrame) -> DataFrame:
    """Add the posterior mean ``rate`` and standard deviation ``rate_sd`` for each group.

    Requires the columns ``trials``, ``failures`` and ``prior_rate``.

    Each group's prior is a beta distribution with mean ``prior_rate``. Its ``prior_weight``, in trials, is
    fitted across all groups by the method of moments: a group's squared Pearson residual has expected value
    ``1 + (trials - 1) / (prior_weight + 1)``. Higher between-group variance therefore means less shrinkage.
    """
    squared_residual = "pow(failures - trials * prior_rate, 2) / (trials * prior_rate * (1 - prior_rate) + 1e-12)"
    correlation = (
        f"coalesce(try_divide(sum({squared_residual} - 1), sum(trials - 1)), 0)"
    )
    weight = f"greatest({WEAKEST_PRIOR}D, 1 / greatest({correlation}, 1 / {STRONGEST_PRIOR + 1}) - 1)"
    return (
        groups.withColumn(
            "prior_weight",
            groups.filter("trials > 1").selectExpr(f"round({weight}, 6)").scalar(),
        )
        .withColumn(
            "rate",
            expr("(failures + prior_weight * prior_rate) / (trials + prior_weight)"),
        )
        .withColumn(
            "rate_sd", expr("sqrt(rate * (1 - rate) / (trials + prior_weight + 1))")
        )
    )
