"""Query entry points for the external roll of known former members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.skew import repeat_rows
from cohortkit.plans.roll import (
    disagreements,
    identities,
    jobs,
    linkage,
    profile,
    recall,
)
from cohortkit.plans.roll.crosswalk import Crosswalk
from cohortkit.plans.service import cohort
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project import open_project, open_project_release
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release


def roll_profile(spark: SparkSession, release_dir: str) -> DataFrame:
    """Count total and distinct roll rows, and distinct rows by the agency ids they contain."""
    return profile.profile_completeness(Release(spark, release_dir)["service_roll"])


def roll_duplicate_rows(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return every copy of each duplicated roll row."""
    return profile.find_duplicate_rows(Release(spark, release_dir)["service_roll"])


def roll_conflicting_ids(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return agency ids that the roll pairs with multiple distinct ids from another agency."""
    return profile.find_conflicting_ids(Release(spark, release_dir)["service_roll"])


def roll_crosswalk_agreement(spark: SparkSession, release_dir: str) -> DataFrame:
    """Check whether the two crosswalks, and a row's two welfare ids, resolve to the same person."""
    release = Release(spark, release_dir)
    crosswalk = Crosswalk.of(release, disagreements.CHECKED_ROUTES)
    return disagreements.count_route_agreement(release["service_roll"], crosswalk)


def roll_link_checks(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return each distinct roll row with its id conflicts, links, failures and disagreements."""
    return linkage.generate_candidates(
        *linkage.prepare_linkage_inputs(Release(spark, release_dir))
    )


def roll_link_summary(spark: SparkSession, release_dir: str) -> DataFrame:
    """Summarise linkage quality, showing which categories of rows are accepted or rejected."""
    return linkage.summary(*linkage.prepare_linkage_inputs(Release(spark, release_dir)))


def roll_linkage_build(
    spark: SparkSession, release_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the roll, link it to people, and write the accepted links with a quality label."""
    return jobs.link_roll(Release(spark, release_dir), ProjectArea(spark, output_dir))


def roll_weighted_linkage(
    spark: SparkSession, release_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match roll rows to people one-to-one, weighting each id by its reliability."""
    return jobs.run_weighted_linkage(
        Release(spark, release_dir), ProjectArea(spark, output_dir)
    )


def roll_disagreement_resolution(spark: SparkSession, release_dir: str) -> DataFrame:
    """Resolve rows that link to multiple people by excluding candidates who are too young."""
    release = Release(spark, release_dir)
    crosswalk = Crosswalk.of(release, linkage.ID_TYPES)
    return disagreements.resolve_by_age(
        release["service_roll"], crosswalk, release["person_details"]
    )


def roll_cohort_flags(
    spark: SparkSession,
    release_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each link with its residency, spine, cohort membership and former-member flags."""
    release = open_project_release(spark, release_dir, output_dir)
    flagged = recall.add_member_flags(
        linkage.members(release),
        release["person_details"],
        cohort.build_service_cohort(release, rules),
    )
    return repeat_rows(flagged.select("uid", *recall.FLAG_COLUMNS, "n_copies")).drop(
        "n_copies"
    )


def roll_summary_report(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Report the cohort's coverage of known former members as eleven stacked tables."""
    return jobs.summarise_roll(*open_project(spark, release_dir, output_dir), rules)


def roll_recall_by_source(
    spark: SparkSession,
    release_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute the share of known former members identified by each source."""
    release = open_project_release(spark, release_dir, output_dir)
    return recall.compute_recall_by_source(
        linkage.members(release), cohort.evidence(release, rules)
    )


def roll_recall_by_threshold(
    spark: SparkSession,
    release_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute recall for each minimum number of sources required for cohort membership."""
    release = open_project_release(spark, release_dir, output_dir)
    return recall.compute_recall_by_threshold(
        linkage.members(release), cohort.evidence(release, rules)
    )


def identity_clusters(spark: SparkSession, release_dir: str) -> DataFrame:
    """Cluster person ids connected by shared agency ids to find split or conflated identities."""
    release = Release(spark, release_dir)
    return identities.build_identity_clusters(
        release["id_crosswalk"], release["service_roll"]
    )
