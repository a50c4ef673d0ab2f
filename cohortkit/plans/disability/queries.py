"""Entry points for functional difficulty queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.disability import histories, jobs, levels
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release

LATER_DELIVERY_CUTOFF = datetime(2019, 1, 1, tzinfo=UTC)


def survey_difficulty_levels(spark: SparkSession, release_dir: str) -> DataFrame:
    """Recode the six difficulty questions in the census and two surveys to a three-level scale."""
    release = Release(spark, release_dir)
    return levels.extract_survey_observations(
        release["survey_responses"], release["id_crosswalk"]
    )


def support_need_levels(spark: SparkSession, release_dir: str) -> DataFrame:
    """Join support needs to their assessment and person, and recode them as high limitations."""
    release = Release(spark, release_dir)
    return levels.extract_support_need_observations(
        release["health_assessments"], release["id_crosswalk"]
    )


def aged_care_levels(spark: SparkSession, release_dir: str) -> DataFrame:
    """Recode the thirteen aged-care assessment items to six three-level measures."""
    return levels.extract_aged_care_observations(
        Release(spark, release_dir)["health_assessments"]
    )


def disability_records(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return one record per person, source and day, with the maximum level of each measure."""
    return levels.build_disability_records(Release(spark, release_dir))


def disability_latest_record(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return the latest functional difficulty record for each person."""
    return histories.get_latest_records(disability_records(spark, release_dir))


def disability_spells_build(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build and write spells in which each observation is valid until the person's next one."""
    return jobs.build_spells(
        Release(spark, release_dir), ProjectArea(spark, output_dir, database)
    )


def disability_spells_condensed(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return condensed histories, in which a spell starts only when the level or source changes."""
    return histories.build_condensed_spells(disability_records(spark, release_dir))


def disability_spells_merge(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    since: datetime = LATER_DELIVERY_CUTOFF,
    database: str | None = None,
) -> DataFrame:
    """Merge new and late-arriving observations, and return each spell with its merge action.

    If the spell table does not exist, it is first built from the data received before ``since``.
    """
    release = Release(spark, release_dir)
    area = ProjectArea(spark, output_dir, database)
    if not area.has(jobs.SPELLS_TABLE):
        jobs.build_spells(release.received_before(since), area)
    return jobs.merge_spells(release, area).select(
        *histories.SPELL_SCHEMA.names, "merge_action"
    )


def disability_by_quarter(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return each person's seven difficulty levels as of the end of each quarter."""
    release = Release(spark, release_dir)
    quarters_df = release["person_quarters"].select("uid", "quarter_start")
    return histories.with_quarter_end_levels(
        quarters_df, levels.build_disability_records(release)
    )


def disability_transitions(spark: SparkSession, release_dir: str) -> DataFrame:
    """Count level transitions to identify temporary limitations and disagreement between sources."""
    return histories.count_transitions(disability_records(spark, release_dir))
