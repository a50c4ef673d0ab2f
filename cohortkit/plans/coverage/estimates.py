"""Fast coverage estimates for a release, using sketches instead of exact distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.reshape import append
from cohortkit.operators.sketches import (
    approx_distinct_with_totals,
    estimate_set_overlaps,
)
from cohortkit.plans.service.payroll import is_defence_payment, filter_valid_payments
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.release import Release
from cohortkit.sources.schemas import MONEY_TOTAL

STACKED_TABLES = ("survey_responses", "agency_records", "education_records")
WHOLE_TABLES = ("payroll", "benefit_payments")

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_employer_headcounts(
    payroll_df: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return row counts and estimated headcounts per employer and year; totals have a null year."""
    payments_df = (
        filter_valid_payments(payroll_df, rules)
        .filter(F.isnotnull("employer_id"))
        .withColumn("pay_year", F.year("period_date"))
    )
    counts_df = approx_distinct_with_totals(
        payments_df, "employer_id", "pay_year", "uid"
    )
    return counts_df.withColumnRenamed("n_distinct", "approx_people")


def estimate_earnings_quartiles(
    payroll_df: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate quartiles of annual earnings across all employers, by year and service status."""
    annual_earnings_df = (
        filter_valid_payments(payroll_df, rules)
        .groupBy("uid", F.year("period_date").alias("pay_year"))
        .agg(
            F.sum("gross").cast(MONEY_TOTAL).alias("earnings"),
            F.bool_or(is_defence_payment(rules)).alias("serving"),
        )
    )
    has_served = F.bool_or("serving").over(
        Window.partitionBy("uid").orderBy("pay_year")
    )
    status = (
        F.when(F.col("serving"), "serving")
        .when(has_served, "former")
        .otherwise("other")
    )
    quartiles = F.percentile_approx(
        "earnings", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        annual_earnings_df.withColumn("service_status", status)
        .groupBy("pay_year", "service_status")
        .agg(
            F.count("*").alias("n_people"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def estimate_dataset_overlap(release: Release) -> DataFrame:
    """Estimate the distinct people in each raw dataset and in each pairwise intersection."""
    people_df = append(
        *(release[table].select("dataset", "uid") for table in STACKED_TABLES),
        *(
            release[table].select(F.lit(table).alias("dataset"), "uid")
            for table in WHOLE_TABLES
        ),
    )
    return estimate_set_overlaps(people_df.filter(F.isnotnull("uid")), "dataset", "uid")
