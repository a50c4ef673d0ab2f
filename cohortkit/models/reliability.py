"""Estimate each source's false negative and false positive rates for service, without labels.

This is a latent class model: service is a binary latent variable, and the sources are conditionally
independent given it (Hui and Walter, 1980). Expectation maximisation (EM) infers the error rates
from above-chance agreement between sources. Payroll data does not cover people who left before it
began, and pension data does not cover the young, so sensitivity is estimated per generation.

The likelihood depends only on the number of people with each combination of sources. Spark computes
these counts and scores each person; the fit itself handles at most 2^14 patterns per stratum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag, total
from cohortkit.functions.people import MALE
from cohortkit.models.convergence import warn_unconverged
from cohortkit.plans.service.cohort import (
    SOURCES,
    explode_sources,
    compute_source_masks,
)
from cohortkit.sources.scratch import materialize

# First birth year of each generation after the oldest. Null birth years get their own bucket.
GENERATION_START_YEARS = (1940, 1955, 1970, 1985, 2005)
N_GENERATIONS = len(GENERATION_START_YEARS) + 2

# Pseudo-count that shrinks each generation's sensitivity towards the pooled estimate.
PRIOR_SAMPLE_SIZE = 10.0
# Prior false positive rate of a source, expressed as one in N people.
PRIOR_FALSE_POSITIVE_ONE_IN = 1000.0
TOLERANCE = 1e-6


class Reliability(NamedTuple):
    """Model output: error rates per source in ``sources``, scores per person in ``people``."""

    sources: DataFrame
    people: DataFrame


def _fit(
    pattern_counts: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model by EM.

    Returns log-odds intercepts by generation and sex, and coefficients by generation and source.
    """
    generation, male, mask, n = pattern_counts.T
    in_source = (mask[:, None] >> np.arange(len(SOURCES)) & 1).astype(float)
    by_generation = np.eye(N_GENERATIONS)[generation].T
    by_sex = np.eye(2)[male]
    # Initialise so that more sources mean a higher probability, which prevents label switching.
    p_served = 1 - 0.99 * 0.5 ** in_source.sum(axis=1)
    for _ in range(max_iterations):
        n_served = (n * p_served)[:, None]
        n_not_served = (n * (1 - p_served))[:, None]
        pooled_sensitivity = ((n_served * in_source).sum(axis=0) + 0.5) / (
            n_served.sum() + 1
        )
        sensitivity = (
            by_generation @ (n_served * in_source)
            + PRIOR_SAMPLE_SIZE * pooled_sensitivity
        ) / (by_generation @ n_served + PRIOR_SAMPLE_SIZE)
        fpr = ((n_not_served * in_source).sum(axis=0) + 1) / (
            n_not_served.sum() + PRIOR_FALSE_POSITIVE_ONE_IN
        )
        prior_odds = (by_generation @ (n_served * by_sex) + 0.1) / (
            by_generation @ (n_not_served * by_sex) + 1
        )
        absent_log_ratio = np.log((1 - sensitivity) / (1 - fpr))
        intercepts = np.log(prior_odds) + absent_log_ratio.sum(axis=1, keepdims=True)
        coefficients = np.log(sensitivity / fpr) - absent_log_ratio
        log_odds = intercepts[generation, male] + (
            coefficients[generation] * in_source
        ).sum(axis=1)
        p_served, prev_p_served = 1 / (1 + np.exp(-log_odds)), p_served
        if np.allclose(p_served, prev_p_served, rtol=0, atol=TOLERANCE):
            break
    else:
        warn_unconverged("the reliability model", max_iterations)
    return intercepts, coefficients


def _posterior_probability(intercepts: np.ndarray, coefficients: np.ndarray) -> Column:
    def lookup_by_generation(table: np.ndarray) -> Column:
        return F.array(*(F.lit(row) for row in table))[F.col("generation")]

    terms = F.transform(
        lookup_by_generation(coefficients),
        lambda coef, bit: coef * F.bit_get("source_mask", bit),
    )
    log_odds = F.aggregate(
        terms, lookup_by_generation(intercepts)[F.col("male")], lambda acc, x: acc + x
    )
    return 1 / (1 + F.exp(-log_odds))


def estimate(
    people: DataFrame, evidence: DataFrame, max_iterations: int = 20_000
) -> Reliability:
    """Fit the model to everyone who is on the register or in any source."""
    birth_year = F.col("birth_year")
    generation = F.when(birth_year.isNull(), N_GENERATIONS - 1).otherwise(
        total(flag(birth_year >= year) for year in GENERATION_START_YEARS)
    )
    population = materialize(
        people.join(compute_source_masks(evidence), "uid", "full").select(
            "uid",
            generation.alias("generation"),
            flag(F.col("sex_code") == MALE).alias("male"),
            F.zeroifnull("source_mask").alias("source_mask"),
        )
    )
    patterns = population.groupBy("generation", "male", "source_mask").agg(
        F.count("*").alias("n")
    )
    pattern_counts = np.array(sorted(patterns.collect()), dtype=int).reshape(-1, 4)
    p_served = _posterior_probability(*_fit(pattern_counts, max_iterations))

    in_source = F.bit_get("source_mask", "bit")
    n_served = F.col("n") * F.col("p_served")
    n_not_served = F.col("n") * (1 - F.col("p_served"))
    error_rates = (
        patterns.withColumn("p_served", p_served)
        .select("*", explode_sources())
        .groupBy("source")
        .agg(
            F.sum(in_source * F.col("n")).alias("n_found"),
            F.try_divide(F.sum(n_served * (1 - in_source)), F.sum(n_served)).alias(
                "miss_rate"
            ),
            F.try_divide(F.sum(n_not_served * in_source), F.sum(n_not_served)).alias(
                "false_flag_rate"
            ),
        )
    )
    scored = population.select(
        "uid", F.bit_count("source_mask").alias("n_sources"), p_served.alias("p_served")
    )
    return Reliability(error_rates, scored)
