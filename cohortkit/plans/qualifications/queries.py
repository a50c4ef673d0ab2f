"""Entry points for qualifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.qualifications import awards, highest, jobs
from cohortkit.plans.service.payroll import get_employment_dates
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.corrections import summarize_corrections
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release


def qualification_awards(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return census, school, tertiary and industry qualifications as dated events."""
    return awards.extract_all_awards(Release(spark, release_dir))


def highest_qualification_spells(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return each person's highest qualification as spells, for point-in-time lookups."""
    return highest.spells(qualification_awards(spark, release_dir))


def qualification_quarter_spells(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return highest-qualification spells aligned to calendar quarters."""
    return highest.align_spells_to_quarters(
        highest_qualification_spells(spark, release_dir)
    )


def qualification_provider_entities(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return the providers that awarded each person's level by quarter, for contributor counts."""
    release = Release(spark, release_dir)
    all_awards = awards.extract_all_awards(release)
    provider_spells = highest.build_provider_spells(
        all_awards, highest.spells(all_awards)
    )
    return highest.get_providers_by_quarter(release["person_quarters"], provider_spells)


def qualification_master_update(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write each person's qualification band to the stored master table."""
    return jobs.update_master(
        Release(spark, release_dir), ProjectArea(spark, output_dir, database)
    )


def apply_qualification_corrections(
    spark: SparkSession, release_dir: str, output_dir: str, database: str | None = None
) -> DataFrame:
    """Apply inserted, updated and deleted awards and quarters to the stored master table.

    The spells and provider tables are also corrected. Returns the changes by table and person.
    """
    release = Release(spark, release_dir)
    area = ProjectArea(spark, output_dir, database)
    return summarize_corrections(jobs.apply_table_corrections(release, area))


def census_award_proxy_dates(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return census awards, backdating school ones to December of the year the holder turned 18."""
    release = Release(spark, release_dir)
    census_awards = awards.extract_census_awards(release["survey_responses"])
    return awards.backdate_school_awards(census_awards, release["person_details"])


def awards_by_year(spark: SparkSession, release_dir: str) -> DataFrame:
    """Count awards, people and providers by year.

    Census records are excluded because they do not record when a qualification was awarded.
    """
    education = Release(spark, release_dir)["education_records"]
    return awards.count_awards_by_year(awards.extract_provider_awards(education))


def qualification_over_service(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return each defence employee's highest qualification at entry, at exit and now."""
    release = Release(spark, release_dir)
    spells = highest.spells(awards.extract_all_awards(release))
    return highest.get_levels_over_service(
        get_employment_dates(release["payroll"], rules), spells
    )
