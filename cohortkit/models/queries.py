"""Entry points for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.models import (
    membership,
    occupation_text,
    persistence,
    reliability,
    weights,
)
from cohortkit.operators.reshape import append
from cohortkit.plans.disability.levels import build_disability_records
from cohortkit.plans.occupations.texts import extract_mentions
from cohortkit.plans.roll.linkage import members
from cohortkit.plans.service.cohort import evidence, build_service_cohort
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.release import Release


def occupation_text_classifier(spark: SparkSession, release_dir: str) -> DataFrame:
    """Score every free-text occupation by how likely it is to indicate military service."""
    release = Release(spark, release_dir)
    return occupation_text.classify(
        extract_mentions(release), release["occupation_lookup"]
    )


def roll_membership_model(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Score each person by how closely their indicators, age and sex match known roll members."""
    release = Release(spark, release_dir)
    return membership.score_people(
        release["person_details"],
        build_service_cohort(release, rules),
        members(release),
    )


def comparison_group_weights(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Weight the comparison group to match former members on age, sex and ethnicity."""
    release = Release(spark, release_dir)
    return weights.comparison_weights(
        release["person_details"], build_service_cohort(release, rules)
    )


def source_reliability_model(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return per-source error rates and per-person service probabilities, tagged by ``row_type``."""
    release = Release(spark, release_dir)
    estimates = reliability.estimate(
        release["person_details"], evidence(release, rules)
    )
    return append(
        estimates.sources.select(F.lit("source").alias("row_type"), "*"),
        estimates.people.select(F.lit("person").alias("row_type"), "*"),
    )


def disability_persistence_model(spark: SparkSession, release_dir: str) -> DataFrame:
    """Score each dated disability record with the probability that difficulty is persistent."""
    return persistence.score_persistence(
        build_disability_records(Release(spark, release_dir))
    )
