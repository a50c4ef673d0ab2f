"""Write the cohort tables to a project area and update them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.changes import compare_after_changes
from cohortkit.plans.service import cohort, pensions
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.corrections import TableCorrection, PersonTables, DerivedTable
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release

COHORT_TABLE = "cohort_population"
COHORT_2019_TABLE = "cohort_2019"
PENSION_RANGES_TABLE = "pension_ranges"
TABLES = (COHORT_TABLE, COHORT_2019_TABLE, PENSION_RANGES_TABLE)
DIGESTS_TABLE = f"{COHORT_TABLE}/_digests"


def build_cohort(
    release: Release,
    area: ProjectArea,
    rules: ServiceRules = DEFAULT_RULES,
    control_totals: bool = False,
    stored_evidence: DataFrame | None = None,
) -> DataFrame:
    """Write the cohort, 2019 former members and pension ranges tables, and return the cohort.

    Pass ``stored_evidence`` to reuse evidence already persisted for the same release and rules.
    """
    lineage = release.stamp(cohort.INPUTS, rules)
    is_stored = stored_evidence is not None
    evidence = stored_evidence if is_stored else cohort.evidence(release, rules)
    _tables(area, rules).build(evidence, lineage, control_totals, is_stored)
    return area.read(COHORT_TABLE)


def correct_tables(
    release: Release, area: ProjectArea, rules: ServiceRules = DEFAULT_RULES
) -> dict[str, TableCorrection]:
    """Apply a release's inserts, updates and deletes to the three stored tables."""
    lineage = release.stamp(cohort.INPUTS, rules)
    return _tables(area, rules).correct(cohort.evidence(release, rules), lineage)


def update_cohort(
    release: Release, area: ProjectArea, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Update the stored tables and compare each current cohort row with its previous version."""
    return compare_after_changes(
        *correct_tables(release, area, rules)[COHORT_TABLE], ["uid"]
    )


def _tables(area: ProjectArea, rules: ServiceRules) -> PersonTables:
    def build_pension_ranges(evidence: DataFrame) -> DataFrame:
        return pensions.compute_receipt_ranges(
            evidence.filter(F.col("source") == cohort.PENSION_SOURCE)
        )

    former_table = DerivedTable(
        COHORT_2019_TABLE, ["uid"], lambda df: df.filter("former_2019 = 1")
    )
    cohort_table = DerivedTable(
        COHORT_TABLE, ["uid"], lambda df: cohort.indicators(df, rules), [former_table]
    )
    ranges_table = DerivedTable(
        PENSION_RANGES_TABLE, ["uid", "serv_code"], build_pension_ranges
    )
    return PersonTables(area, DIGESTS_TABLE, [cohort_table, ranges_table], rules)
