"""Leavers' annual earnings and benefit receipt after their last defence payment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.medians import compute_exact_medians
from cohortkit.operators.reshape import append
from cohortkit.operators.skew import salted_join
from cohortkit.plans.outcomes.annual import MAIN_BENEFIT_TIER
from cohortkit.plans.outcomes.survival import get_leavers_with_deaths, month_number
from cohortkit.plans.service.payroll import filter_valid_payments
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize


def build_follow_up_years(
    release: Release, data_start: date, data_end: date, rules: ServiceRules
) -> DataFrame:
    """Build one row per leaver and ``year_nbr``, with ``earnings``, ``ratio`` and ``on_benefit``.

    Year 0 is the twelve months ending with the last defence payment, and ``ratio`` is earnings
    relative to that baseline. A year is included only if the data cover all of its months and it
    ends before the leaver's death.
    """
    payroll_returns = release["payroll"]
    benefits = release["benefit_payments"]
    last_month = F.least(month_number("died") - 1, month_number(F.lit(data_end)))
    leavers = materialize(
        get_leavers_with_deaths(payroll_returns, release["life_events"], rules)
        .withColumn("left", month_number("last_payment"))
        .withColumn("last_year", F.floor((last_month - F.col("left")) / 12).cast("int"))
        .filter(
            (F.col("left") - 11 >= month_number(F.lit(data_start)))
            & (F.col("last_year") >= 0)
        )
        .select("uid", F.year("last_payment").alias("exit_year"), "left", "last_year")
    )
    payments = salted_join(
        filter_valid_payments(payroll_returns, rules).drop("received_at"),
        leavers,
        ["uid"],
    )
    benefit_periods = benefits.filter(F.col("tier") == MAIN_BENEFIT_TIER).filter(
        "start_date <= end_date"
    )
    benefit_periods = salted_join(
        benefit_periods.select("uid", "start_date", "end_date"), leavers, ["uid"]
    )
    exploded_years = F.explode(F.sequence(F.lit(0), "last_year"))
    year_nbr = F.col("year_nbr")
    combined = append(
        leavers.withColumn("year_nbr", exploded_years),
        payments.withColumn("year_nbr", _years_since_exit("period_date")),
        benefit_periods.withColumn("year_nbr", exploded_years),
    )
    in_benefit_period = year_nbr.between(
        _years_since_exit("start_date"), _years_since_exit("end_date")
    )
    baseline_earnings = F.max(F.when(year_nbr == 0, F.col("earnings"))).over(
        Window.partitionBy("uid")
    )
    return (
        combined.filter(year_nbr.between(0, F.col("last_year")))
        .groupBy("uid", "exit_year", "year_nbr")
        .agg(
            F.zeroifnull(F.sum("gross")).alias("earnings"),
            (F.count_if(in_benefit_period) > 0).alias("on_benefit"),
        )
        .withColumn(
            "ratio", F.try_divide(F.col("earnings").cast("double"), baseline_earnings)
        )
    )


def summarise_by_years_since_exit(follow_up_years: DataFrame) -> DataFrame:
    """Aggregate follow-up years by exit year and years since exit.

    Returns counts of people, earners and benefit recipients, mean earnings and the median ratio.
    """
    follow_up_years = materialize(
        follow_up_years.withColumn("cell", F.struct("exit_year", "year_nbr"))
    )
    metrics = follow_up_years.groupBy("cell").agg(
        F.count("*").alias("n_people"),
        F.count_if(F.col("earnings") > 0).alias("n_earners"),
        F.count_if("on_benefit").alias("n_on_benefit"),
        (F.sum("earnings").cast("double") / F.count("*")).alias("mean_earnings"),
    )
    medians = compute_exact_medians(follow_up_years, "cell", "ratio").withColumnRenamed(
        "median", "median_ratio"
    )
    return metrics.join(medians, "cell", "left").select("cell.*", "*").drop("cell")


def _years_since_exit(date_col: str) -> Column:
    return F.ceil((month_number(date_col) - F.col("left")) / 12).cast("int")
