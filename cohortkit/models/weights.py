"""Weight the comparison group to match former members on age, sex and ethnicity.

Uses entropy balancing (Hainmueller, 2012), which finds the weights closest to uniform that match
the covariate means. The weights are log-linear in the covariates, and the coefficients are fitted
by Newton's method. Each iteration runs one aggregation over the distinct covariate patterns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag
from cohortkit.functions.people import ETHNICITY_COLUMNS
from cohortkit.models.convergence import warn_unconverged
from cohortkit.plans.service.cohort import REPORT_YEAR, former_status_column
from cohortkit.sources.scratch import materialize

BINARY_COVARIATES = ("sex_code", *ETHNICITY_COLUMNS.values())

# A small L2 penalty keeps the coefficients finite when exact balance is infeasible.
RIDGE = 1e-5
# Convergence threshold for each component of the gradient, in standard deviations.
TOLERANCE = 1e-3


class _Moments(NamedTuple):
    mass: float
    mean: np.ndarray
    covariance: np.ndarray


def _compute_moments(patterns: DataFrame, weight: Column | int = 1) -> _Moments | None:
    """Compute weighted moments of the covariates ``x``.

    Returns ``None`` if the input is empty, or the weights sum to zero or overflow.
    """
    outer_product = F.expr("flatten(transform(x, a -> transform(x, b -> a * b)))")
    rows = (
        patterns.select(
            (F.col("n") * weight).alias("w"), F.array_prepend("x", 1.0).alias("x")
        )
        .select("w", F.posexplode(outer_product))
        .groupBy("pos")
        .agg(F.sum(F.col("w") * F.col("col")))
        .collect()
    )
    sums = np.array([value for _, value in sorted(rows)])
    if not rows or sums[0] == 0 or not np.isfinite(sums).all():
        return None
    means = sums.reshape(len(BINARY_COVARIATES) + 2, -1) / sums[0]
    return _Moments(
        sums[0], means[0, 1:], means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    )


def _exponential_tilt(coefs: np.ndarray, centre: np.ndarray) -> Column:
    terms = (f"{coef}D * (x[{i}] - {centre[i]}D)" for i, coef in enumerate(coefs))
    return F.exp(F.expr(" + ".join(terms)))


def _fit_balancing_weight(
    controls: DataFrame, current: _Moments, target: _Moments, max_iterations: int
) -> Column:
    """Fit a weight column that matches ``controls`` to the target's means and total weight.

    Pass the unweighted moments of ``controls`` as ``current``.
    """
    variance = (
        np.diag(current.covariance + target.covariance) / 2
        + (current.mean - target.mean) ** 2
    )
    variance = np.where(variance > 1e-6, variance, 1.0)
    ridge = RIDGE * variance
    coefs = np.zeros_like(ridge)
    weight = F.lit(1.0)
    loss = np.log(current.mass)
    step_size = 1.0
    for _ in range(max_iterations):
        gradient = current.mean - target.mean + ridge * coefs
        if np.max(gradient**2 / variance) < TOLERANCE**2:
            break
        trial_coefs = coefs - step_size * np.linalg.solve(
            current.covariance + np.diag(ridge), gradient
        )
        # Centre on the current means to avoid overflow; the shift cancels out in the loss.
        trial_weight = _exponential_tilt(trial_coefs, current.mean)
        moments = _compute_moments(controls, trial_weight)
        loss_offset = (
            trial_coefs @ (current.mean - target.mean) + ridge @ trial_coefs**2 / 2
        )
        if moments and np.log(moments.mass) + loss_offset < loss:
            coefs = trial_coefs
            weight = trial_weight
            current = moments
            loss = np.log(moments.mass) + loss_offset
            step_size = min(1.0, 2 * step_size)
        else:
            step_size /= 4
    else:
        warn_unconverged("entropy balancing", max_iterations)
    return weight / current.mass * target.mass


def comparison_weights(
    people: DataFrame,
    cohort: DataFrame,
    year: int = REPORT_YEAR,
    max_iterations: int = 100,
) -> DataFrame:
    """Return a ``weight`` for each person with a known birth year.

    Former members have weight 1. Comparison group weights are fitted, and sum to the number of
    former members in ``year``.
    """
    covariates = F.array(
        "birth_year", *(flag(F.col(name) == 1) for name in BINARY_COVARIATES)
    )
    population = materialize(
        people.filter(F.isnotnull("birth_year"))
        .join(cohort, "uid", "left")
        .withColumn("is_former", F.zeroifnull(former_status_column(year)))
        .select("uid", "is_former", covariates.cast("array<double>").alias("x"))
    )
    patterns = materialize(
        population.groupBy("is_former", "x").agg(F.count("*").alias("n"))
    )
    is_former = F.col("is_former") == 1
    controls = patterns.filter(~is_former)
    target_moments = _compute_moments(patterns.filter(is_former))
    control_moments = _compute_moments(controls)
    weight = F.lit(0.0)
    if target_moments and control_moments:
        weight = _fit_balancing_weight(
            controls, control_moments, target_moments, max_iterations
        )
    return population.select(
        "uid", "is_former", F.when(is_former, 1.0).otherwise(weight).alias("weight")
    )
