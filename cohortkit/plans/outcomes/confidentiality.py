"""Apply disclosure control to counts of people before export from the protected database.

Small cells and cells with a single provider are suppressed. The rest get unbiased random rounding
to base three, using the cell key method: each person's ID is hashed with a secret seed, and the
combined keys of a cell determine its rounding. The same set of people therefore always gets the
same value in any report, and repeated queries cannot average out the rounding.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.reshape import append
from cohortkit.plans.outcomes import comparisons, disclosure
from cohortkit.plans.qualifications import awards
from cohortkit.plans.roll import linkage, recall
from cohortkit.plans.service import reports
from cohortkit.plans.service.cohort import FORMER_COLUMN, build_service_cohort
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize
from cohortkit.sources.spreadsheets import write_csv

RELEASED_EXPORT = "released_counts"
CHECKER_EXPORT = "true_counts_for_checker"
ROUNDING_BASE = 3
CELL_COLUMNS = ["report", "section", "col1", "val1"]
PUBLIC_SEED = 0

# This report's table totals are treated as public. In other reports, a section's tables share a total.
REPORT_WITH_KNOWN_TOTALS = "qualification_cohort_comparison"
# These two cells count the same people: resident roll members not identified by the cohort.
IS_DUPLICATE_CELL = f"""
report = 'roll_summary_report' AND section = '1'
AND (col1 = 'identified and {FORMER_COLUMN}' AND val1 <=> '0-0' OR col1 = 'Source' AND val1 IS NULL)
"""


def compute_true_counts(
    release: Release, seed: int | None, rules: ServiceRules
) -> DataFrame:
    """Return the cells of the three count reports, with ``n``, ``n_providers`` and ``cell_key``."""
    if seed is None:
        warnings.warn(
            "no secret seed was given, so anyone can redo this rounding", stacklevel=3
        )
        seed = PUBLIC_SEED
    person_key = F.xxhash64(F.lit(seed), "uid")
    people = release["person_details"]
    cohort = materialize(build_service_cohort(release, rules))
    qualification_counts = comparisons.compare_qualifications(
        release["person_quarters"],
        awards.extract_all_awards(release),
        cohort,
        person_key,
    ).withColumnsRenamed({"cohort_group": "col1", "band": "val1", "n_people": "n"})
    report_dfs = {
        "cohort_demographic_tables": reports.demographic_tables(
            cohort, people, person_key=person_key
        ),
        "roll_summary_report": recall.build_summary_tables(
            linkage.members(release), people, cohort, person_key
        ),
        REPORT_WITH_KNOWN_TOTALS: qualification_counts,
    }
    # The first column of each report identifies the section.
    labelled_dfs = (
        df.withColumns({"report": F.lit(name), "section": df[0].cast("string")})
        for name, df in report_dfs.items()
    )
    return append(*labelled_dfs).select(*CELL_COLUMNS, "n", "n_providers", "cell_key")


def suppress_and_round(
    cells: DataFrame, min_people: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each cell with either a ``suppression`` reason or a rounded ``n_released``."""
    n = F.col("n")
    suppression_reason = F.when(n < min_people, disclosure.FEW_PEOPLE_REASON).when(
        F.col("n_providers") == 1, "one provider"
    )
    should_round_up = (
        F.pmod(F.xxhash64("cell_key"), F.lit(ROUNDING_BASE)) < n % ROUNDING_BASE
    )
    rounded_count = (
        n - n % ROUNDING_BASE + F.when(should_round_up, ROUNDING_BASE).otherwise(0)
    )
    released_count = F.when(suppression_reason.isNull(), rounded_count)
    result_cols = suppression_reason.alias("suppression"), released_count.alias(
        "n_released"
    )
    return cells.select(*CELL_COLUMNS, *carry, *result_cols)


def export_counts(cells: DataFrame, area: ProjectArea, min_people: int) -> DataFrame:
    """Export the protected cells and the true counts separately, and return the protected cells."""
    cells = materialize(cells)
    write_csv(cells.drop("cell_key"), area.export_folder(CHECKER_EXPORT))
    write_csv(
        suppress_and_round(cells, min_people), area.export_folder(RELEASED_EXPORT)
    )
    return suppress_and_round(cells, min_people)


def export_with_secondary_suppression(
    cells: DataFrame, area: ProjectArea, min_people: int
) -> DataFrame:
    """Export like :func:`export_counts`, adding secondary suppression so totals reveal no count.

    The bounds of all hidden cells are recomputed independently, and nothing is released if they
    expose a count. The output checker's copy includes the bounds and flags the cells that no
    suppression can protect.
    """
    total_known = F.col("report") == REPORT_WITH_KNOWN_TOTALS
    constraint_cols = {
        "family": F.concat_ws(
            "/", "report", "section", F.when(total_known, F.col("col1"))
        ),
        "total_known": total_known,
        "twin": F.expr(IS_DUPLICATE_CELL),
    }
    protected_df = materialize(
        suppress_and_round(cells, min_people, ["n", "n_providers"]).withColumns(
            constraint_cols
        )
    )
    audit_df = materialize(
        disclosure.audit_suppression(
            disclosure.with_secondary(protected_df, min_people), min_people
        )
        .withColumn("n_released", F.when(F.col("secondary") == 0, F.col("n_released")))
        .drop(*constraint_cols)
    )
    write_csv(audit_df, area.export_folder(CHECKER_EXPORT))
    if exposed_cell := audit_df.filter("exposed").select(CELL_COLUMNS).first():
        raise disclosure.DisclosureError(
            f"the count of {tuple(exposed_cell)} could be worked out"
        )
    # Sort by the cell columns, because the order in which cells were selected leaks their sizes.
    released_df = audit_df.select(
        *CELL_COLUMNS, "suppression", "secondary", "n_released"
    )
    write_csv(released_df.orderBy(CELL_COLUMNS), area.export_folder(RELEASED_EXPORT))
    return audit_df.select(*released_df.columns, "n_low", "n_high")
