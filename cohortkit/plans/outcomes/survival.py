"""Survival analysis of post-service outcomes: time to civilian employment and mortality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.people import is_resident_between
from cohortkit.plans.outcomes.annual import first_day, explode_years
from cohortkit.plans.service import payroll
from cohortkit.plans.service.cohort import PAYROLL_SOURCE
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.plans.service.signals import explode_life_event_parties

MORTALITY_YEARS = tuple(range(2013, 2022))


def month_number(date_col: Column | str) -> Column:
    """Convert a date to a month index that is consecutive across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def get_leavers_with_deaths(
    payroll_returns: DataFrame, life_events: DataFrame, rules: ServiceRules
) -> DataFrame:
    """Return former defence employees with their ``last_payment`` and month of death (``died``)."""
    deaths = (
        explode_life_event_parties(life_events)
        .filter(F.col("party") == "deceased")
        .groupBy("uid")
        .agg(F.min("start_date").alias("died"))
    )
    employees = payroll.get_employment_dates(payroll_returns, rules)
    return employees.filter(F.col("last_payment") < rules.current_from).join(
        deaths, "uid", "left"
    )


def estimate_months_to_civilian_job(
    payroll_returns: DataFrame,
    life_events: DataFrame,
    data_end: date,
    rules: ServiceRules,
) -> DataFrame:
    """Build the Kaplan-Meier table of months from last defence payment to first civilian payment.

    Leavers who are not hired are censored in the month of their death or of ``data_end``, whichever
    is earlier. The final windows are unpartitioned, but their input is only one row per month.
    """
    exit_month = F.col("left")
    censor_month = F.col("until")
    hire_month = F.col("month")
    leavers = (
        get_leavers_with_deaths(payroll_returns, life_events, rules)
        .select(
            "uid",
            month_number("last_payment").alias("left"),
            month_number(F.least("died", F.lit(data_end))).alias("until"),
        )
        .filter(censor_month > exit_month)
    )
    paid_months = (
        payroll.filter_valid_payments(payroll_returns, rules)
        .filter(~payroll.is_defence_payment(rules))
        .groupBy("uid")
        .agg(F.collect_set(month_number("period_date")).alias("months"))
    )
    first_paid_month = F.array_min(
        F.filter("months", lambda month: month.between(exit_month + 1, censor_month))
    )
    event_counts = (
        leavers.join(paid_months, "uid", "left")
        .withColumn("month", first_paid_month)
        .groupBy((F.coalesce(hire_month, censor_month) - exit_month).alias("month_nbr"))
        .agg(
            F.count(hire_month).alias("n_hired"),
            F.count_if(hire_month.isNull()).alias("n_censored"),
        )
    )
    n_hired = F.col("n_hired")
    n_at_risk = F.sum(n_hired + F.col("n_censored")).over(
        Window.orderBy(F.desc("month_nbr"))
    )
    share_not_hired = F.product(1 - n_hired / F.col("n_at_risk")).over(
        Window.orderBy("month_nbr")
    )
    risk_table = event_counts.select(
        "month_nbr", n_at_risk.alias("n_at_risk"), "n_hired", "n_censored"
    )
    return risk_table.withColumn("share_not_hired", share_not_hired)


def compare_mortality(
    people: DataFrame, evidence: DataFrame, life_events: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compare observed deaths with those expected by age and sex, for residents alive on 1 January.

    People count as former personnel only from the year after the first evidence of their service.
    Otherwise, those identified by their death registration would add deaths to the group without
    contributing any person-years.
    """
    deaths = (
        life_events.filter(
            (F.col("dataset") == "death") & F.col("event_year").between(1, 9999)
        )
        .groupBy(F.col("deceased_uid").alias("uid"))
        .agg(F.min("event_year").alias("death_year"))
    )
    evidence_year = F.year("start_date")
    ref_year = F.col("ref_year")
    service_years = evidence.groupBy("uid").agg(
        F.min(evidence_year).alias("identified_in"),
        F.max(F.when(F.col("source") == PAYROLL_SOURCE, evidence_year)).alias(
            "last_paid_in"
        ),
    )
    is_off_payroll = F.isnull("last_paid_in") | (F.col("last_paid_in") < ref_year - 1)
    cohort_group = F.when(
        (F.col("identified_in") < ref_year) & is_off_payroll, "former"
    ).otherwise("other")
    population = people.filter(F.isnotnull("birth_year")).join(deaths, "uid", "left")
    stratum_cols = ["ref_year", "birth_year", "sex_code"]
    stratum_counts = (
        explode_years(population.join(service_years, "uid", "left"), years)
        .filter(is_resident_between(first_day(), first_day()))
        .filter(F.coalesce("death_year", ref_year) >= ref_year)
        .groupBy(*stratum_cols, cohort_group.alias("cohort_group"))
        .agg(
            F.count("*").alias("people"),
            F.count_if(F.col("death_year") == ref_year).alias("deaths"),
        )
    )
    stratum_window = Window.partitionBy(stratum_cols)
    pooled_rate = F.sum("deaths").over(stratum_window) / F.sum("people").over(
        stratum_window
    )
    return (
        stratum_counts.withColumn("expected", F.col("people") * pooled_rate)
        .groupBy("ref_year", "cohort_group")
        .agg(
            F.sum("people").alias("n_people"),
            F.sum("deaths").alias("n_deaths"),
            F.sum("expected").alias("expected_deaths"),
            F.try_divide(F.sum("deaths"), F.sum("expected")).alias("mortality_ratio"),
        )
    )
