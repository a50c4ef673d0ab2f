"""Write the linked roll and its comparison with the cohort to a project area."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.reshape import append
from cohortkit.operators.skew import repeat_rows
from cohortkit.plans.roll import disagreements, linkage, profile, recall, weights
from cohortkit.plans.roll.crosswalk import Crosswalk
from cohortkit.plans.service import cohort
from cohortkit.plans.service.jobs import COHORT_TABLE, build_cohort
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize

LINK_INPUTS = ("service_roll", "id_crosswalk")
SUMMARY_INPUTS = (*LINK_INPUTS, *cohort.INPUTS, "person_details")

LINKS_TABLE = "roll_clean"
SUMMARY_TABLE = "roll_summary"
WEIGHTED_LINKS_TABLE = "roll_weighted_links"

PREVIEW_ROWS = 10
# Exceeds the row count of any report, so output is never truncated.
MAX_REPORT_ROWS = 100

Reporter = Callable[[str, DataFrame], None]


def print_report(title: str, rows: DataFrame) -> None:
    """Print a report to standard output."""
    print(title)
    rows.show(MAX_REPORT_ROWS, truncate=False)


def link_roll(
    release: Release, area: ProjectArea, report: Reporter | None = print_report
) -> DataFrame:
    """Report on roll and linkage quality, then write and return the accepted links."""
    roll_df = release["service_roll"]
    full_crosswalk = Crosswalk.of(release)
    crosswalk = full_crosswalk.on(linkage.ID_TYPES)
    validated_df = linkage.validate_roll_rows(roll_df, crosswalk)
    if report:
        report("Preview of the roll", roll_df.limit(PREVIEW_ROWS))
        report("Repeats and missing ids", profile.profile_completeness(roll_df))
        report(
            "Agreement of the crosswalks",
            disagreements.count_route_agreement(roll_df, full_crosswalk),
        )
        report("Quality of the linkage", linkage.summary(validated_df, crosswalk))
    links_df = repeat_rows(linkage.get_accepted_links(validated_df, crosswalk)).drop(
        "n_copies"
    )
    return area.write(LINKS_TABLE, links_df, release.stamp(LINK_INPUTS))


def run_weighted_linkage(
    release: Release, area: ProjectArea, report: Reporter | None = print_report
) -> DataFrame:
    """Write the best one-to-one links to a separate table and return every distinct roll row.

    A link is flagged ``recovered`` if its person is not among the rule-based accepted links.
    """
    validated_df, crosswalk = linkage.prepare_linkage_inputs(release)
    n_people = release["id_crosswalk"].agg(F.count_distinct("uid")).first()[0]
    reliabilities_df, scored_df = weights.link(validated_df, crosswalk, n_people)
    if report:
        report("Reliability of each id", reliabilities_df)
    scored_df = materialize(scored_df)
    accepted_df = (
        linkage.get_accepted_links(validated_df, crosswalk)
        .selectExpr("uid", "0 AS recovered")
        .distinct()
    )
    links_df = (
        scored_df.filter(F.isnotnull("uid"))
        .join(accepted_df, "uid", "left")
        .fillna(1, "recovered")
    )
    links_df = links_df.select(*scored_df.columns, "recovered")
    stored_df = area.write(WEIGHTED_LINKS_TABLE, links_df, release.stamp(LINK_INPUTS))
    return append(stored_df, scored_df.filter(F.isnull("uid")))


def summarise_roll(
    release: Release, area: ProjectArea, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Tabulate the stored links against the stored cohort, building either if missing or stale."""
    if not area.has(LINKS_TABLE, release.stamp(LINK_INPUTS)):
        link_roll(release, area, report=None)
    if not area.has(COHORT_TABLE, release.stamp(cohort.INPUTS, rules)):
        build_cohort(release, area, rules)
    members_df = area.read(LINKS_TABLE).select("uid").distinct()
    summary_df = recall.build_summary_tables(
        members_df, release["person_details"], area.read(COHORT_TABLE)
    )
    return area.write(SUMMARY_TABLE, summary_df, release.stamp(SUMMARY_INPUTS, rules))
