"""Derive defence force employment from monthly payroll returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.text import code_in
from cohortkit.operators.skew import salted_join
from cohortkit.operators.spells import number_month_runs
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.plans.service.signals import CENSUSES
from cohortkit.sources.schemas import MONEY_TOTAL

# Date range covered by the payroll data.
PAYROLL_START = date(2012, 1, 1)
PAYROLL_END = date(2022, 5, 31)


def filter_valid_payments(
    payroll: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Keep payroll rows above ``rules.token_amount``, dropping token payments and corrections."""
    return payroll.filter(F.col("gross") > rules.token_amount)


def is_defence_payment(rules: ServiceRules = DEFAULT_RULES) -> Column:
    """Return whether a payroll row comes from the defence employer."""
    return F.col("employer_id").isin(*rules.employer_ids)


def filter_defence_payments(
    payroll: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Keep valid payments from the defence employer."""
    return filter_valid_payments(payroll, rules).filter(is_defence_payment(rules))


def aggregate_daily_pay(payments: DataFrame) -> DataFrame:
    """Sum ``gross`` per person and ``period_date``, limiting each person to one row per day."""
    return payments.groupBy("uid", "period_date").agg(F.sum("gross").alias("gross"))


def is_in_final_year(pay_date: Column, last_payment: Column) -> Column:
    """Return whether ``pay_date`` is no more than twelve months before the last payment."""
    return pay_date >= F.add_months(last_payment, -12)


def status_flag_aggregates(pay_date: Column, rules: ServiceRules) -> list[Column]:
    """Return aggregates that flag previous and current employees; null for people never paid."""
    is_current = F.max(pay_date) >= rules.current_from
    return [
        (~is_current).cast("int").alias("ir_prevemployee"),
        is_current.cast("int").alias("ir_currentemployee"),
    ]


def year_flag_aggregates(pay_date: Column, rules: ServiceRules) -> list[Column]:
    """Return one aggregate per year: 1 if the person was paid that year, otherwise null."""
    return [
        F.max(F.when(F.year(pay_date) == year, 1)).alias(f"employee{year}")
        for year in rules.employee_years
    ]


def get_employment_dates(
    payroll: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return each defence employee's ``first_payment`` and ``last_payment`` dates."""
    return (
        filter_defence_payments(payroll, rules)
        .groupBy("uid")
        .agg(
            F.min("period_date").alias("first_payment"),
            F.max("period_date").alias("last_payment"),
        )
    )


def compute_tenure(
    payroll: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Compute first and last payment, final-year earnings and status flags per defence employee."""
    pay_date = F.col("period_date")
    daily_pay = aggregate_daily_pay(filter_defence_payments(payroll, rules)).withColumn(
        "is_recent",
        is_in_final_year(pay_date, F.max(pay_date).over(Window.partitionBy("uid"))),
    )
    recent_pay = F.when(F.col("is_recent"), F.col("gross"))
    return daily_pay.groupBy("uid").agg(
        F.min(pay_date).alias("first_payment"),
        F.max(pay_date).alias("last_payment"),
        F.sum(recent_pay).cast(MONEY_TOTAL).alias("earnings_last12months"),
        *status_flag_aggregates(pay_date, rules),
        *year_flag_aggregates(pay_date, rules),
    )


def build_service_spells(
    payroll: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Group consecutive months with defence pay into spells, numbered per person."""
    monthly_pay = (
        filter_defence_payments(payroll, rules)
        .groupBy("uid", F.trunc("period_date", "month").alias("month"))
        .agg(F.sum("gross").alias("gross"))
    )
    return (
        number_month_runs(monthly_pay, "uid", "month", "spell_nbr")
        .groupBy("uid", "spell_nbr")
        .agg(
            F.min("month").alias("start_date"),
            F.last_day(F.max("month")).alias("end_date"),
            F.count("*").cast("int").alias("n_months"),
            F.sum("gross").cast(MONEY_TOTAL).alias("total_gross"),
        )
    )


def rank_member_employers(
    surveys: DataFrame,
    payroll: DataFrame,
    rules: ServiceRules = DEFAULT_RULES,
    census: str = "census_2018",
) -> DataFrame:
    """Rank employers by their census-month headcount of people reporting a military occupation."""
    _, census_date, _ = CENSUSES[census]
    in_census_month = F.col("period_date").between(
        census_date.replace(day=1), F.last_day(F.lit(census_date))
    )
    members = surveys.filter(
        (F.col("dataset") == census) & code_in("occupation_code", rules.occupations)
    )
    employment = (
        payroll.filter(in_census_month & F.isnotnull("employer_id"))
        .select("uid", "employer_id")
        .distinct()
    )
    employment = salted_join(employment, members.select("uid").distinct(), ["uid"])
    # The rollup's grand total row (null employer_id) counts members across all employers.
    headcounts = employment.rollup("employer_id").agg(
        F.count_distinct("uid").alias("n_people")
    )
    return (
        headcounts.filter(F.isnotnull("employer_id"))
        .join(F.broadcast(_rank_headcounts(headcounts)), "n_people")
        .select("employer_id", "n_people", "people_share", "employer_rank")
    )


def _rank_headcounts(headcounts: DataFrame) -> DataFrame:
    """Compute the share and rank of each distinct headcount.

    Headcounts that sum to n have fewer than sqrt(2n) distinct values, so ranking the values
    instead of the employers keeps the global sort, and the broadcast of its result, small.
    """
    rank_window = Window.orderBy(F.desc("n_people"))
    n_employers = F.col("n_employers")
    return (
        headcounts.groupBy("n_people")
        .agg(F.count("employer_id").alias("n_employers"))
        .select(
            "n_people",
            (F.col("n_people") / F.max("n_people").over(rank_window)).alias(
                "people_share"
            ),
            (F.sum(n_employers).over(rank_window) - n_employers + 1)
            .cast("int")
            .alias("employer_rank"),
        )
    )
