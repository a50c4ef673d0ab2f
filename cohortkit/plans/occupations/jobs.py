"""Manual coding workflow: export worklists and import the coded spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag, literal_map
from cohortkit.functions.text import try_parse_int, text_key
from cohortkit.operators.changes import compare_versions
from cohortkit.plans.occupations import texts
from cohortkit.plans.service.cohort import FORMER_COLUMN, build_service_cohort
from cohortkit.plans.service.jobs import build_cohort
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.sources.project import LOOKUP_TABLE, with_imported_lookup
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release
from cohortkit.sources.spreadsheets import read_spreadsheets, write_spreadsheets

WORKLIST_INPUTS = ("agency_records", "life_events", LOOKUP_TABLE)
WORKLIST_TABLE = "occupation_worklist"
REJECTED_EXPORT = "occupation_lookup_rejected"
WORKLIST_EXPORT = "occupation_worklist_csv"

# Labels are read as strings so that rejected rows preserve the raw input. The worklist's count
# columns are only for the coders' reference: they are optional and ignored on import.
CODING_COLUMNS = ("occ_text_raw", "service_related", "ex_service")
SPREADSHEET_SCHEMA = """
    occ_text_raw string, service_related string, ex_service string,
    n_mentions bigint, n_people bigint
"""

# Indicators derived from manually coded text, and the coding effect for each merge action.
TEXT_FLAGS = ("occ_birth", "occ_marriage", "occ_civil", "occ_death", "occ_hospital")
CODING_EFFECTS = {"inserted": "added", "updated": "changed", "unchanged": "unchanged"}


def import_lookup(spreadsheet_dir: str, area: ProjectArea) -> DataFrame:
    """Import the coded spreadsheets into a lookup with one row per dataset and text, and return it.

    Rows that lack a text or a label of 0 or 1 are exported with a rejection reason. Duplicate
    texts take the maximum of each label, and are flagged ``conflicting`` if the coders disagree.
    """
    label = try_parse_int("service_related")
    rejection_reason = F.when(
        F.isnull("occ_text_raw") | (F.rtrim("occ_text_raw") == ""), "no text"
    ).when(label.isNull() | (label > 1), "service_related is not 0 or 1")
    raw_df = read_spreadsheets(area.spark, spreadsheet_dir, SPREADSHEET_SCHEMA)
    coded_df = raw_df.select(*CODING_COLUMNS, "dataset")
    rejected_df = coded_df.withColumn("reason", rejection_reason).filter(
        F.isnotnull("reason")
    )
    write_spreadsheets(rejected_df, area.export_folder(REJECTED_EXPORT))
    lookup_df = (
        coded_df.filter(rejection_reason.isNull())
        .groupBy("dataset", text_key("occ_text_raw").alias("text_key"))
        .agg(
            F.count("*").alias("n_rows"),
            F.max(label).alias("service_related"),
            F.max(F.col("ex_service").try_cast("int")).alias("ex_service"),
            flag(F.min(label) != F.max(label)).alias("conflicting"),
        )
    )
    return area.write(LOOKUP_TABLE, lookup_df)


def export_worklist(release: Release, area: ProjectArea) -> DataFrame:
    """Write and return the worklist of uncoded texts, also exporting it as spreadsheets to fill in."""
    uncoded_df = texts.build_worklist(
        texts.extract_mentions(release), release["occupation_lookup"]
    )
    worklist_df = area.write(WORKLIST_TABLE, uncoded_df, release.stamp(WORKLIST_INPUTS))
    export_df = worklist_df.selectExpr(
        "text_key AS occ_text_raw",
        "string(NULL) AS service_related",
        "string(NULL) AS ex_service",
        "n_mentions",
        "n_people",
        "dataset",
    )
    write_spreadsheets(export_df, area.export_folder(WORKLIST_EXPORT))
    return worklist_df


def recode_cohort(
    release: Release, spreadsheet_dir: str, area: ProjectArea, rules: ServiceRules
) -> DataFrame:
    """Import the spreadsheets, write the recoded cohort, and compare it with the release's cohort.

    Subsequent jobs in this project area use the imported lookup. The release is not modified.
    """
    import_lookup(spreadsheet_dir, area)
    recoded_df = build_cohort(with_imported_lookup(release, area), area, rules)
    comparison_df = compare_versions(
        build_service_cohort(release, rules), recoded_df, ["uid"]
    )
    coding_effect = literal_map(CODING_EFFECTS)[F.col("merge_action")]
    return comparison_df.select(
        "uid", *TEXT_FLAGS, FORMER_COLUMN, coding_effect.alias("coding_effect")
    )
