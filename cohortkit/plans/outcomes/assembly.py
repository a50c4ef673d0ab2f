"""The analysis table: every indicator for every person and quarter."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import quarter_end
from cohortkit.functions.flags import flag
from cohortkit.functions.people import is_resident_between
from cohortkit.operators.changes import compare_versions
from cohortkit.operators.skew import estimate_num_partitions, repartition_by_keys
from cohortkit.plans.disability import histories, levels
from cohortkit.plans.disability.scales import ANY_LEVEL_COLUMN
from cohortkit.plans.qualifications import awards, highest
from cohortkit.plans.service import cohort
from cohortkit.plans.service.cohort import (
    FORMER_COLUMN,
    build_service_cohort,
    add_cohort_status,
)
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project_area import TableLayout, ProjectArea
from cohortkit.sources.release import Release
from cohortkit.sources.schemas import MONEY_TOTAL

INPUTS = (
    *cohort.INPUTS,
    *levels.INPUTS,
    *awards.INPUTS,
    "person_quarters",
    "person_details",
)
ANALYSIS_TABLE = "analysis_table"


def with_earnings(
    quarters: DataFrame, payroll: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Add each person's pay from all employers in the quarter; null without any."""
    earnings = payroll.groupBy(
        "uid", F.trunc("period_date", "quarter").alias("quarter")
    ).agg(F.sum("gross").cast(MONEY_TOTAL).alias("earnings"))
    keyed = quarters.withColumn("quarter", F.trunc("quarter_start", "quarter"))
    keyed, earnings = (
        repartition_by_keys(side, n_tasks, "uid", "quarter")
        for side in (keyed, earnings)
    )
    return keyed.join(earnings.hint("merge"), ["uid", "quarter"], "left").drop(
        "quarter"
    )


def filter_to_quarters(payroll: DataFrame, quarters: DataFrame) -> DataFrame:
    """Payroll is the largest table; two constant dates let the scan skip the other years."""
    first_day, last_day = quarters.agg(
        F.trunc(F.min("quarter_start"), "quarter"), quarter_end(F.max("quarter_start"))
    ).first()
    return payroll.filter(
        F.col("period_date").between(F.lit(first_day), F.lit(last_day))
    )


def build_analysis_table(
    release: Release, rules: ServiceRules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Cohort status, residence, earnings, disability and qualification at each quarter's end.

    After the earnings every step is keyed by person, so they all share one partitioning.
    Tables of people compress so well that their file size would get millions of rows broadcast,
    so every join is told to merge. For the same reason tasks are sized by rows, not by bytes.
    ``carry`` names further columns of ``person_quarters`` to keep.
    """
    quarters = release["person_quarters"].select("uid", "quarter_start", *carry)
    n_tasks = estimate_num_partitions(quarters)
    rows = with_earnings(
        quarters, filter_to_quarters(release["payroll"], quarters), n_tasks
    )
    rows = histories.with_quarter_end_levels(
        rows, levels.build_disability_records(release), (ANY_LEVEL_COLUMN,), n_tasks
    )
    level_spells = highest.spells(awards.extract_all_awards(release))
    rows = highest.with_quarter_end_level(rows, level_spells.hint("merge"))
    rows = add_cohort_status(rows, build_service_cohort(release, rules).hint("merge"))
    last_day = F.col("last_day")
    return (
        rows.withColumn("last_day", quarter_end("quarter_start"))
        .join(release["person_details"].hint("merge"), "uid", "left")
        .select(
            "uid",
            "quarter_start",
            "identified",
            FORMER_COLUMN,
            flag(is_resident_between(last_day, last_day)).alias("resident"),
            "earnings",
            ANY_LEVEL_COLUMN,
            awards.LEVEL,
            *carry,
        )
    )


def write_analysis_table(
    release: Release, area: ProjectArea, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Store the analysis table, a folder per quarter, in place of an earlier one; and return it."""
    origin = release.stamp(INPUTS, rules)
    by_quarter = TableLayout(partition_by="quarter_start")
    return area.write(
        ANALYSIS_TABLE, build_analysis_table(release, rules), origin, layout=by_quarter
    )


def refresh_quarters(
    release: Release,
    area: ProjectArea,
    quarters: Sequence[date],
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Assemble some quarters anew, and return the whole stored table with a ``refresh_action``.

    Only these quarters' payroll is summed and only their folders are written; they all change at
    once or not at all. Other quarters are ``kept`` as published, even if late records would change
    them, so the table does not count as a full build of this release.
    """
    is_refreshed = F.col("quarter_start").isin(*quarters)
    before = area.read(ANALYSIS_TABLE)
    wanted = release["person_quarters"].filter(is_refreshed)
    rows = build_analysis_table(release.with_tables({"person_quarters": wanted}), rules)
    origin = release.stamp(INPUTS, rules, sorted(quarters))
    refreshed = area.replace_partitions(
        ANALYSIS_TABLE, rows, "quarter_start", quarters, origin
    )
    replaced = before.filter(is_refreshed).hint("merge")
    compared = compare_versions(replaced, refreshed, ["uid", "quarter_start"])
    kept = before.filter(~is_refreshed).withColumn("refresh_action", F.lit("kept"))
    return kept.union(compared.select(*before.columns, "merge_action"))
