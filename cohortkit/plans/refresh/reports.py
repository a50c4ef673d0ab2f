"""Materialize a project area's reports and measure how new manual coding changes their metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.models.weights import comparison_weights
from cohortkit.operators.concurrency import run_concurrently
from cohortkit.operators.reshape import append, make_struct, stack_structs
from cohortkit.plans.disability import levels
from cohortkit.plans.occupations.jobs import import_lookup
from cohortkit.plans.outcomes import annual, comparisons, survival
from cohortkit.plans.qualifications import awards
from cohortkit.plans.roll import jobs as roll
from cohortkit.plans.service import cohort
from cohortkit.plans.service.cohort import REPORT_YEARS
from cohortkit.plans.service.jobs import COHORT_TABLE, build_cohort
from cohortkit.plans.service.reports import demographic_tables
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.sources.project import with_imported_lookup
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import free_materialized, materialize


class ReportSpec(NamedTuple):
    """A report's output ``table`` and ``inputs``. Its first two columns are section and subject.

    ``figures`` lists the metric columns, and is empty for a union of one-way frequency tables.
    """

    table: str
    inputs: Sequence[str]
    figures: Sequence[str] = ()


PERSON_INPUTS = (*cohort.INPUTS, "person_details")
DEMOGRAPHICS_REPORT = ReportSpec("cohort_demographic_tables", PERSON_INPUTS)
ROLL_SUMMARY_REPORT = ReportSpec(roll.SUMMARY_TABLE, roll.SUMMARY_INPUTS)
MORTALITY_REPORT = ReportSpec(
    "cohort_mortality_comparison",
    PERSON_INPUTS,
    ("n_people", "n_deaths", "mortality_ratio"),
)
OUTCOMES_REPORT = ReportSpec(
    "weighted_outcome_comparison",
    (*PERSON_INPUTS, *levels.INPUTS, *awards.INPUTS),
    ("n_former", "former_mean", "other_mean"),
)
REPORTS = {
    "cohort_demographic_tables": DEMOGRAPHICS_REPORT,
    "roll_summary_report": ROLL_SUMMARY_REPORT,
    "cohort_mortality_comparison": MORTALITY_REPORT,
    "weighted_outcome_comparison": OUTCOMES_REPORT,
}


@dataclass
class ReportIntermediates:
    """Expensive intermediate results, cached for reuse by runs that differ only in the lookup."""

    evidence: DataFrame | None = None
    outcomes: DataFrame | None = None

    def store_evidence(self, release: Release, rules: ServiceRules) -> DataFrame:
        """Materialize the evidence for this release's lookup, replacing any previous version."""
        previous_df = self.evidence
        if previous_df is None:
            self.evidence = materialize(cohort.evidence(release, rules))
        else:
            self.evidence = materialize(
                cohort.recode_evidence(previous_df, release, rules)
            )
            free_materialized(previous_df)
        return self.evidence

    def store_outcomes(
        self, release: Release, cohort_df: DataFrame, rules: ServiceRules
    ) -> DataFrame:
        """Materialize the comparison outcomes once, since they do not depend on the lookup."""
        if self.outcomes is None:
            outcomes_df = annual.outcomes(release, cohort_df, REPORT_YEARS, rules)
            self.outcomes = materialize(
                comparisons.select_comparison_outcomes(outcomes_df)
            )
        return self.outcomes

    def free(self) -> None:
        """Free the materialized DataFrames. Call this once no further run needs them."""
        for df in (self.evidence, self.outcomes):
            if df is not None:
                free_materialized(df)


def materialize_reports(
    release: Release,
    area: ProjectArea,
    rules: ServiceRules,
    intermediates: ReportIntermediates | None = None,
) -> dict[str, DataFrame]:
    """Materialize and return the four reports, using the area's imported lookup if it has one.

    A report is rebuilt unless it was built from the same rules and its current inputs. The lookup
    counts as an input, so changing it invalidates the reports. Runs with the same release and
    rules can share ``intermediates``.
    """
    release, intermediates = (
        with_imported_lookup(release, area),
        intermediates or ReportIntermediates(),
    )
    get_evidence = cache(partial(intermediates.store_evidence, release, rules))
    if not area.has(COHORT_TABLE, release.stamp(cohort.INPUTS, rules)):
        build_cohort(release, area, rules, stored_evidence=get_evidence())
    cohort_df = area.read(COHORT_TABLE)
    people_df = release["person_details"]

    def build_mortality_report() -> DataFrame:
        life_events_df = release["life_events"]
        return survival.compare_mortality(
            people_df, get_evidence(), life_events_df, survival.MORTALITY_YEARS
        )

    def build_outcomes_report() -> DataFrame:
        fit_tasks = (
            partial(comparison_weights, people_df, cohort_df, year)
            for year in REPORT_YEARS
        )
        weights_by_year = dict(
            zip(REPORT_YEARS, run_concurrently(area.spark, fit_tasks))
        )
        return comparisons.compare_weighted_outcomes(
            intermediates.store_outcomes(release, cohort_df, rules), weights_by_year
        )

    builders = {
        DEMOGRAPHICS_REPORT: partial(demographic_tables, cohort_df, people_df),
        MORTALITY_REPORT: build_mortality_report,
        OUTCOMES_REPORT: build_outcomes_report,
    }

    def read_or_build(report: ReportSpec) -> DataFrame:
        fingerprint = release.stamp(report.inputs, rules)
        if area.has(report.table, fingerprint):
            return area.read(report.table)
        if report is ROLL_SUMMARY_REPORT:
            return roll.summarise_roll(release, area, rules)
        return area.write(report.table, builders[report](), fingerprint)

    report_dfs = run_concurrently(
        area.spark, (partial(read_or_build, report) for report in REPORTS.values())
    )
    return dict(zip(REPORTS, report_dfs))


def compute_coding_impact(
    release: Release, spreadsheet_dir: str, area: ProjectArea, rules: ServiceRules
) -> DataFrame:
    """Import coded spreadsheets, rebuild the reports, and return old and new metric values."""
    intermediates = ReportIntermediates()
    old_reports = materialize_reports(release, area, rules, intermediates)
    import_lookup(spreadsheet_dir, area)
    new_reports = materialize_reports(release, area, rules, intermediates)
    intermediates.free()
    return (
        append(
            _unpivot_metrics(old_reports, "old_value"),
            _unpivot_metrics(new_reports, "new_value"),
        )
        .groupBy("report", "section", "col1", "val1")
        .agg(
            F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
        )
    )


def _unpivot_metrics(reports: Mapping[str, DataFrame], value_col: str) -> DataFrame:
    """Unpivot all reports to one row per metric, with its value in ``value_col``."""
    unpivoted_dfs = []
    for report_name, df in reports.items():
        labelled_metrics = [
            (metric, metric) for metric in REPORTS[report_name].figures
        ] or [(F.col("val1"), "n")]
        key_fields = {
            "report": report_name,
            "section": df[0].cast("string"),
            "col1": df[1],
        }
        metric_structs = (
            make_struct(
                **key_fields, val1=label, **{value_col: F.col(metric).cast("double")}
            )
            for label, metric in labelled_metrics
        )
        unpivoted_dfs.append(stack_structs(df, [], metric_structs))
    return append(*unpivoted_dfs)
