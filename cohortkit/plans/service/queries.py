"""Entry points for signals, payroll, pensions and the cohort."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.service import (
    cohort,
    eras,
    exits,
    jobs,
    payroll,
    pensions,
    reports,
    signals,
)
from cohortkit.plans.service.cohort import FORMER_COLUMN
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project import open_project, open_project_release
from cohortkit.sources.release import Release

EARLIER_RELEASE_CUTOFF = datetime(2020, 10, 1, tzinfo=UTC)


def census_signals(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return census responses with a military occupation or the defence industry."""
    return signals.extract_census_signals(
        Release(spark, release_dir)["survey_responses"], rules
    )


def labour_survey_signals(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return labour survey responses with a military occupation or the defence industry."""
    return signals.extract_labour_survey_signals(
        Release(spark, release_dir)["survey_responses"], rules
    )


def social_survey_signals(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return social survey responses with a military occupation."""
    return signals.extract_social_survey_signals(
        Release(spark, release_dir)["survey_responses"], rules
    )


def accident_claim_signals(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return accident claims made by members of the armed forces."""
    return signals.extract_accident_claim_signals(
        Release(spark, release_dir)["agency_records"], rules
    )


def border_journey_signals(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return border crossings with a military occupation code."""
    return signals.extract_border_journey_signals(
        Release(spark, release_dir)["agency_records"], rules
    )


def visa_signals(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return one signal per person, military visa occupation and decision date."""
    return signals.extract_visa_signals(
        Release(spark, release_dir)["agency_records"], rules
    )


def life_event_parties(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return one dated row per party to a birth, death, marriage or civil union registration."""
    return signals.explode_life_event_parties(
        Release(spark, release_dir)["life_events"]
    )


def life_event_signals(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return registration parties whose free-text occupation was manually coded as military."""
    release = Release(spark, release_dir)
    return signals.extract_life_event_signals(
        release["life_events"], release["occupation_lookup"]
    )


def hospital_signals(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return hospital stays with a coded or free-text military occupation."""
    release = Release(spark, release_dir)
    return signals.extract_hospital_signals(
        release["agency_records"], release["occupation_lookup"], rules
    )


def service_signals(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the union of signals from all thirteen occupation sources."""
    return signals.extract_all_signals(Release(spark, release_dir), rules)


def defence_employer_discovery(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Rank the employers of military census respondents to identify the defence employer ID."""
    release = Release(spark, release_dir)
    return payroll.rank_member_employers(
        release["survey_responses"], release["payroll"], rules
    )


def payroll_tenure(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return each defence employee's first and last payment, final-year earnings and status."""
    return payroll.compute_tenure(Release(spark, release_dir)["payroll"], rules)


def payroll_service_spells(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return continuous defence payroll spells, showing gaps in service and re-entries."""
    return payroll.build_service_spells(Release(spark, release_dir)["payroll"], rules)


def pension_payments(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return service-related pensions, supplements and lump sums, with duration and total paid."""
    return pensions.get_service_payments(
        Release(spark, release_dir)["benefit_payments"], rules
    )


def pension_summary(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the service payment tiers each person received and the earliest date of each."""
    return pensions.summarize_payment_tiers(pension_payments(spark, release_dir, rules))


def pension_receipt_ranges(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest and latest receipt dates per person and service payment code."""
    return pensions.compute_receipt_ranges(pension_payments(spark, release_dir, rules))


def pension_code_audit(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize service-related payment codes by tier to detect any that the rules exclude."""
    return pensions.audit_payment_codes(
        Release(spark, release_dir)["benefit_payments"], rules
    )


def pension_spell_checks(
    spark: SparkSession,
    release_dir: str,
    first_day: date = payroll.PAYROLL_START,
    last_day: date = payroll.PAYROLL_END,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Return continuous service pension spells and intervals paid while serving or non-resident."""
    release = Release(spark, release_dir)
    payments = pensions.get_service_payments(release["benefit_payments"], rules)
    service_spells = payroll.build_service_spells(release["payroll"], rules)
    return pensions.check_pension_spells(
        payments, service_spells, release["person_details"], first_day, last_day
    )


def service_cohort_build(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one row of indicators per person with any evidence of military service."""
    return jobs.build_cohort(*open_project(spark, release_dir, output_dir), rules)


def cohort_release_upsert(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    since: datetime = EARLIER_RELEASE_CUTOFF,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the release into the stored cohort and report new or changed members.

    If the cohort table does not exist, it is first built from data received before ``since``.
    """
    release, project_area = open_project(spark, release_dir, output_dir)
    if not project_area.has(jobs.COHORT_TABLE):
        jobs.build_cohort(release.received_before(since), project_area, rules)
    return jobs.update_cohort(release, project_area, rules).select(
        "uid",
        "merge_action",
        "n_changed",
        F.col(f"old.{FORMER_COLUMN}").alias(f"old_{FORMER_COLUMN}"),
        F.col(FORMER_COLUMN).alias(f"new_{FORMER_COLUMN}"),
    )


def cohort_first_identification(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the date and source of each cohort member's first identification."""
    return reports.get_first_identification(
        cohort.evidence(Release(spark, release_dir), rules)
    )


def cohort_source_labels(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Label each member with their evidence types: occupation, industry, pensions, payroll."""
    return cohort.build_service_cohort(Release(spark, release_dir), rules).select(
        "uid",
        cohort.source_label().alias("sources"),
        cohort.source_label(strict=True).alias("strict_sources"),
    )


def cohort_source_overlap(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the overlap in people identified by each pair of sources."""
    return reports.compute_source_overlap(
        cohort.evidence(Release(spark, release_dir), rules)
    )


def signal_payroll_timing(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Count each source's signals before, during and after defence employment."""
    release = Release(spark, release_dir)
    employment_dates = payroll.get_employment_dates(release["payroll"], rules)
    return reports.summarize_signal_timing(
        signals.extract_all_signals(release, rules), employment_dates
    )


def signal_classification_eras(spark: SparkSession, release_dir: str) -> DataFrame:
    """Return the date range in which each source used each classification, for all occupations."""
    release = Release(spark, release_dir)
    return eras.compute_classification_eras(
        release["survey_responses"], release["agency_records"]
    )


def service_exit_bounds(
    spark: SparkSession, release_dir: str, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return each person's last evidence of service and first subsequent evidence of exit."""
    return exits.compute_exit_bounds(Release(spark, release_dir), rules)


def cohort_demographic_tables(
    spark: SparkSession,
    release_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count resident former members in 2019 and 2021 by age, sex and ethnicity."""
    release = open_project_release(spark, release_dir, output_dir)
    members = cohort.build_service_cohort(release, rules)
    return reports.demographic_tables(members, release["person_details"])
