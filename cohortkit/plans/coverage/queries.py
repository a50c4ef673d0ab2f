"""Entry points for release validation and coverage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.coverage import estimates, validation
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release


def source_validation_report(
    spark: SparkSession, release_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and quarantine rows with invalid codes, invalid dates or duplicate crosswalk IDs."""
    return validation.validate(
        Release(spark, release_dir), ProjectArea(spark, output_dir)
    )


def approx_employer_headcounts(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate headcounts per employer, by year and overall, to check payroll coverage."""
    return estimates.estimate_employer_headcounts(
        Release(spark, release_dir)["payroll"], rules
    )


def approx_earnings_quantiles(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate quartiles of annual earnings for serving members, former members and others."""
    return estimates.estimate_earnings_quartiles(
        Release(spark, release_dir)["payroll"], rules
    )


def approx_dataset_overlap(spark: SparkSession, release_dir: str) -> DataFrame:
    """Estimate the number of people shared by each pair of raw datasets before linking them."""
    return estimates.estimate_dataset_overlap(Release(spark, release_dir))
