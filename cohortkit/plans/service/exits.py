"""Estimate bounds on each person's service exit date, including people with no payroll records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag
from cohortkit.operators.reshape import append
from cohortkit.plans.service import payroll, pensions, signals
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize

# The coded sources record current occupation. Registrations indicate current service only if their
# text was coded as not ex-service. Hospital records and death registrations give a lifetime
# occupation, so they never indicate current service.
CURRENT_CODED_SOURCES = ("CEN13", "CEN18", "HLFS", "GSS18", "ACC", "Cust", "IMMIG")
CURRENT_TEXT_SOURCES = ("BIR", "MAR", "CIV")


def compute_exit_bounds(
    release: Release, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return exit date bounds per person with a military occupation, defence pay or service pension.

    ``last_seen_serving`` is the last pay date, falling back to the last current military occupation.
    ``first_seen_out`` is the earliest exit signal on or after that date: the end of the first unpaid
    month that the payroll covers, a pension, an ex-service occupation, or death. ``conflicting``
    flags people with signals outside these bounds, for example after a return to service.
    """
    employment = materialize(payroll.get_employment_dates(release["payroll"], rules))
    last_payment = F.col("last_payment")
    source = F.col("source")
    ex_service = F.col("ex_service")
    is_next_month_covered = F.last_day(last_payment) < F.lit(
        employment.agg(F.max(last_payment)).first()[0]
    )
    is_current = source.isin(*CURRENT_CODED_SOURCES) | (
        source.isin(*CURRENT_TEXT_SOURCES) & (ex_service == 0)
    )
    occupations = signals.extract_all_signals(release, rules).filter(
        F.col("occ_flag") == 1
    )
    service_events = append(
        occupations.select(
            "uid",
            F.when(is_current, F.col("start_date")).alias("stated"),
            F.when(ex_service == 1, F.coalesce("end_date", "start_date")).alias("out"),
        ),
        employment.withColumn(
            "out",
            F.when(is_next_month_covered, F.last_day(F.add_months(last_payment, 1))),
        ),
        pensions.get_service_payments(release["benefit_payments"], rules).selectExpr(
            "uid", "start_date AS out"
        ),
    )
    deaths = signals.explode_life_event_parties(release["life_events"]).filter(
        F.col("party") == "deceased"
    )
    people = (
        append(
            service_events.withColumn("served", F.lit(True)),
            deaths.selectExpr("uid", "end_date AS out"),
        )
        .groupBy("uid")
        .agg(
            F.max("served").alias("served"),
            F.max("stated").alias("stated"),
            F.coalesce(F.max(last_payment), F.max("stated")).alias("last_seen_serving"),
            F.collect_set("out").alias("out"),
        )
    )
    lower_bound = F.col("last_seen_serving")
    upper_bound = F.array_min(
        F.filter("out", lambda day: lower_bound.isNull() | (day >= lower_bound))
    )
    conflicting = flag(
        (F.array_min("out") < lower_bound) | (F.col("stated") > upper_bound)
    )
    return people.filter("served").select(
        "uid",
        lower_bound,
        upper_bound.alias("first_seen_out"),
        conflicting.alias("conflicting"),
    )
