"""Incremental entry points that process all files delivered since the last run, then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release
from cohortkit.streaming import aged_care, employer_totals, signals, tenure
from cohortkit.streaming.runtime import read_delivery_stream


def catch_up_payroll_tenure(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Update each defence employee's tenure from new payroll returns."""
    area = ProjectArea(spark, output_dir)
    payroll_df = read_delivery_stream(spark, "payroll", delivery_dir)
    tenure.start_tenure(payroll_df, area, rules).awaitTermination()
    return tenure.read_tenure_table(area)


def catch_up_employer_totals(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Update each employer's monthly totals from new payroll returns."""
    area = ProjectArea(spark, output_dir)
    payroll_df = read_delivery_stream(spark, "payroll", delivery_dir)
    employer_totals.start_employer_totals(payroll_df, area).awaitTermination()
    return area.read(employer_totals.TOTALS_TABLE)


def catch_up_agency_signals(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str,
    release_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Append signals from new accident, border and hospital records, using a release's lookup."""
    area = ProjectArea(spark, output_dir)
    lookup_df = Release(spark, release_dir)["occupation_lookup"]
    records_df = read_delivery_stream(spark, "agency_records", delivery_dir)
    signals.start_agency_signals(records_df, lookup_df, area, rules).awaitTermination()
    return area.read(signals.AGENCY_TABLE)


def catch_up_visa_signals(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Match new visa occupations and decisions to each other and to records in streaming state."""
    area = ProjectArea(spark, output_dir)
    records_df = read_delivery_stream(spark, "agency_records", delivery_dir)
    signals.start_visa_signals(records_df, area, rules).awaitTermination()
    return area.read(signals.VISA_TABLE)


def catch_up_aged_care_spells(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Update the spells of overall difficulty from new aged-care assessments."""
    area = ProjectArea(spark, output_dir)
    assessments_df = read_delivery_stream(spark, "health_assessments", delivery_dir)
    aged_care.start_aged_care_spells(assessments_df, area).awaitTermination()
    return area.read(aged_care.SPELLS_TABLE)
