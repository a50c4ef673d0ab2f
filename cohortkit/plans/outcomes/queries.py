"""Entry points that combine the service cohort with outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.models.weights import comparison_weights
from cohortkit.operators.concurrency import run_concurrently
from cohortkit.operators.reshape import append
from cohortkit.plans.disability import histories, levels
from cohortkit.plans.outcomes import (
    annual,
    assembly,
    comparisons,
    exposure,
    intervals,
    summary,
    survival,
    trajectories,
)
from cohortkit.plans.outcomes.confidentiality import (
    export_counts,
    export_with_secondary_suppression,
    compute_true_counts,
)
from cohortkit.plans.outcomes.editions import export_edition
from cohortkit.plans.outcomes.survival import MORTALITY_YEARS
from cohortkit.plans.qualifications import awards
from cohortkit.plans.roll import linkage
from cohortkit.plans.roll.jobs import print_report
from cohortkit.plans.service.cohort import (
    REPORT_YEARS,
    evidence,
    indicators,
    add_report_year_cutoffs,
    build_service_cohort,
)
from cohortkit.plans.service.payroll import PAYROLL_END, PAYROLL_START
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project import open_project, open_project_release
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize


def disability_cohort_comparison(
    spark: SparkSession,
    release_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare disability rates of former members and other residents, with an age adjustment."""
    release = open_project_release(spark, release_dir, output_dir)
    return comparisons.compare_disability_rates(
        release["person_details"],
        levels.build_disability_records(release),
        build_service_cohort(release, rules),
    )


def qualification_cohort_comparison(
    spark: SparkSession,
    release_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare qualification bands of former members and everyone else by quarter."""
    release = open_project_release(spark, release_dir, output_dir)
    return comparisons.compare_qualifications(
        release["person_quarters"],
        awards.extract_all_awards(release),
        build_service_cohort(release, rules),
    )


def master_table_assembly(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the analysis table, with all indicators for every person and quarter."""
    return assembly.write_analysis_table(
        *open_project(spark, release_dir, output_dir), rules
    )


def refresh_master_quarters(
    spark: SparkSession,
    release_dir: str,
    output_dir: str,
    quarters: Sequence[date],
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Add or overwrite the given quarters of the stored analysis table, leaving the rest unchanged."""
    return assembly.refresh_quarters(
        *open_project(spark, release_dir, output_dir), quarters, rules
    )


def master_table_summary(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Write a summary of former members and other residents by quarter, region and deprivation."""
    release, area = open_project(spark, release_dir, output_dir)
    provenance = release.stamp(assembly.INPUTS, rules)
    return area.write(
        summary.SUMMARY_TABLE, summary.summarise(release, rules), provenance
    )


def annual_outcomes_build(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = REPORT_YEARS,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each resident's annual earnings, benefit and hospital days, disability and qualification.

    Existing partitions for years outside ``years`` are left unchanged.
    """
    release, area = open_project(spark, release_dir, output_dir)
    cohort = build_service_cohort(release, add_report_year_cutoffs(years, rules))
    return annual.overwrite_year_partitions(
        annual.outcomes(release, cohort, years, rules), area, years
    )


def weighted_outcome_comparison(
    spark: SparkSession,
    release_dir: str,
    years: Sequence[int] = REPORT_YEARS,
    rules: ServiceRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare yearly outcomes of former members with other residents weighted to match them."""
    release = open_project_release(spark, release_dir, output_dir)
    cohort = materialize(
        build_service_cohort(release, add_report_year_cutoffs(years, rules))
    )
    weights_by_year = {
        year: comparison_weights(release["person_details"], cohort, year)
        for year in years
    }
    return comparisons.compare_weighted_outcomes(
        annual.outcomes(release, cohort, years, rules), weights_by_year
    )


def outcomes_by_disability_level(
    spark: SparkSession,
    release_dir: str,
    years: Sequence[int] = REPORT_YEARS,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare earnings and benefit receipt by difficulty level, with an age adjustment."""
    release = Release(spark, release_dir)
    spells = histories.spells(levels.build_disability_records(release))
    return comparisons.compare_by_disability_level(
        annual.build_economic_outcomes(release, years, rules), spells, years
    )


def time_to_civilian_job(
    spark: SparkSession,
    release_dir: str,
    data_end: date = PAYROLL_END,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the months from leaving the defence payroll to starting other paid work."""
    release = Release(spark, release_dir)
    payroll = release["payroll"]
    life_events = release["life_events"]
    return survival.estimate_months_to_civilian_job(
        payroll, life_events, data_end, rules
    )


def cohort_mortality_comparison(
    spark: SparkSession,
    release_dir: str,
    years: Sequence[int] = MORTALITY_YEARS,
    rules: ServiceRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare observed and expected yearly deaths for former members and other residents."""
    release = open_project_release(spark, release_dir, output_dir)
    people = release["person_details"]
    life_events = release["life_events"]
    return survival.compare_mortality(
        people, evidence(release, rules), life_events, years
    )


def confidential_output_release(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    seed: int | None = None,
    min_people: int = 6,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Export the count reports with small cells suppressed and the rest randomly rounded.

    Use the same secret ``seed`` for the whole project. Omitting it emits a warning.
    """
    release, area = open_project(spark, release_dir, output_dir)
    return export_counts(compute_true_counts(release, seed, rules), area, min_people)


def secondary_suppression(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    seed: int | None = None,
    min_people: int = 6,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Export the protected count reports, also hiding cells that would reveal a suppressed count.

    Use the same secret ``seed`` for the whole project. Omitting it emits a warning.
    The returned DataFrame contains each hidden cell's bounds and must not be released.
    """
    release, area = open_project(spark, release_dir, output_dir)
    return export_with_secondary_suppression(
        compute_true_counts(release, seed, rules), area, min_people
    )


def revised_output_release(
    spark: SparkSession,
    release_dir: str,
    output_dir: str,
    seed: int,
    min_people: int = 6,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Export the next edition of the protected counts, masking small changes from earlier editions.

    Use this for every edition, including the first, with the same project area and secret ``seed``.
    The returned DataFrame contains the true counts and must not be released.
    """
    release, area = open_project(spark, release_dir, output_dir)
    return export_edition(compute_true_counts(release, seed, rules), area, min_people)


def time_at_risk_build(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    first_day: date = PAYROLL_START,
    last_day: date = PAYROLL_END,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Write spells when members are alive, resident and out of service, and report admission rates."""
    release, area = open_project(spark, release_dir, output_dir)
    provenance = release.stamp(exposure.INPUTS, rules, first_day, last_day)
    spells = exposure.build_time_at_risk(release, first_day, last_day, rules)
    stored_spells = area.write(exposure.SPELLS_TABLE, spells, provenance)
    rates = area.write(
        exposure.RATES_TABLE,
        exposure.compute_admission_rates(stored_spells),
        provenance,
    )
    print_report(
        "Time at risk and admissions by level of difficulty", rates.orderBy("level")
    )
    return stored_spells


def earnings_after_service(
    spark: SparkSession,
    release_dir: str,
    data_start: date = PAYROLL_START,
    data_end: date = PAYROLL_END,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare leavers' earnings and benefit receipt in each later year with their last service year."""
    follow_up_years = trajectories.build_follow_up_years(
        Release(spark, release_dir), data_start, data_end, rules
    )
    return trajectories.summarise_by_years_since_exit(follow_up_years)


def recall_and_gap_intervals(
    spark: SparkSession,
    release_dir: str,
    seed: int = 0,
    years: Sequence[int] = REPORT_YEARS,
    rules: ServiceRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute 95% confidence intervals for each source's recall and the age-adjusted outcome gaps."""
    release = open_project_release(spark, release_dir, output_dir)
    service_evidence = materialize(evidence(release, rules))
    cohort = indicators(service_evidence, add_report_year_cutoffs(years, rules))
    recall_intervals, gap_intervals = run_concurrently(
        spark,
        [
            lambda: intervals.bootstrap_recall(
                linkage.members(release), service_evidence, seed
            ),
            partial(
                intervals.gaps,
                annual.outcomes(release, cohort, years, rules),
                years,
                seed,
            ),
        ],
    )
    intervals_by_kind = {"recall": recall_intervals, "gap": gap_intervals}
    combined_df = append(
        *(df.withColumn("kind", F.lit(kind)) for kind, df in intervals_by_kind.items())
    )
    return combined_df.select(
        "kind", "item", "ref_year", "n_people", "estimate", "ci_low", "ci_high"
    )
