"""Entry points for free-text occupation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.occupations import jobs, texts
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project import open_project
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release


def import_coded_spreadsheets(
    spark: SparkSession, spreadsheet_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load manually coded spreadsheets into a lookup table, reporting duplicates and conflicts."""
    return jobs.import_lookup(spreadsheet_dir, ProjectArea(spark, output_dir))


def apply_hand_coding(
    spark: SparkSession,
    release_dir: str,
    spreadsheet_dir: str,
    output_dir: str | None = None,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the cohort using the coded spreadsheets, and report who was added or changed."""
    release = Release(spark, release_dir)
    area = ProjectArea(spark, output_dir)
    return jobs.recode_cohort(release, spreadsheet_dir, area, rules)


def occupation_text_audit(
    spark: SparkSession, release_dir: str, word: str = "ARMY"
) -> DataFrame:
    """List hospital occupation codes with their source texts to find miscoded military occupations."""
    return texts.count_codes_for_word(
        Release(spark, release_dir)["agency_records"], word
    )


def occupation_text_worklist(
    spark: SparkSession, release_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the uncoded texts and export them as CSV for manual coding."""
    return jobs.export_worklist(*open_project(spark, release_dir, output_dir))


def occupation_text_near_matches(spark: SparkSession, release_dir: str) -> DataFrame:
    """Suggest labels for misspelled occupations by fuzzy matching against manually coded texts."""
    release = Release(spark, release_dir)
    lookup_df = release["occupation_lookup"]
    return texts.find_nearest_coded(
        texts.build_worklist(texts.extract_mentions(release), lookup_df), lookup_df
    )


def approx_frequent_occupation_texts(
    spark: SparkSession, release_dir: str
) -> DataFrame:
    """Find the most frequent texts in high-cardinality data to prioritize manual coding."""
    return texts.find_frequent_texts(
        texts.extract_mentions(Release(spark, release_dir))
    )
