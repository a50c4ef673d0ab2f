"""Welfare payments restricted to people with military service."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import any_of, flag
from cohortkit.functions.text import code_in
from cohortkit.operators import spell_sets
from cohortkit.operators.reshape import append
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.schemas import MONEY_TOTAL
from cohortkit.sources.scratch import materialize

PENSION, SUPPLEMENT, LUMP_SUM = 1, 2, 3

# Flag column name for each payment tier.
TIER_FLAGS = {
    PENSION: "msd_pension",
    SUPPLEMENT: "msd_supplementary",
    LUMP_SUM: "msd_lumpsum",
}

# War and service pension codes not yet seen in any release and excluded from the rules.
DORMANT_CODES = ("179", "201", "203", "205", "211")


def is_service_payment(rules: ServiceRules = DEFAULT_RULES) -> Column:
    """Return whether a payment's code is in the service code list for its tier."""
    codes_by_tier = {
        PENSION: rules.pension_codes,
        SUPPLEMENT: rules.supplement_codes,
        LUMP_SUM: rules.lump_sum_codes,
    }
    return any_of(
        (F.col("tier") == tier) & code_in("serv_code", codes_by_tier[tier])
        for tier in codes_by_tier
    )


def get_service_payments(
    benefits: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return service payments from all three tiers in one schema, with duration and total paid.

    For lump sums, the start and end dates are the application and decision dates, so the
    duration can be negative.
    """
    is_lump_sum = F.col("tier") == LUMP_SUM
    days_paid = F.col("period_nbr")
    length_days = F.when(is_lump_sum, F.datediff("end_date", "start_date")).otherwise(
        days_paid
    )
    total_payment = F.when(is_lump_sum, F.col("amount")).otherwise(
        days_paid * F.col("daily_gross")
    )
    return benefits.filter(is_service_payment(rules)).select(
        "uid",
        "tier",
        F.rtrim("serv_code").alias("serv_code"),
        "start_date",
        "end_date",
        length_days.alias("length_days"),
        total_payment.cast(MONEY_TOTAL).alias("total_payment"),
    )


def tier_aggregates() -> list[Column]:
    """Build aggregates for each tier's flag and earliest date, followed by an any-tier flag.

    All are null for people with no payment in any tier.
    """
    aggregates = []
    for tier, flag_name in TIER_FLAGS.items():
        in_tier = F.col("tier") == tier
        aggregates.append(F.max(in_tier.cast("int")).alias(flag_name))
        aggregates.append(
            F.min(F.when(in_tier, F.col("start_date"))).alias(f"first_t{tier}")
        )
    return [*aggregates, F.max(F.when(F.isnotnull("tier"), 1)).alias("msd_anypayment")]


def summarize_payment_tiers(payments: DataFrame) -> DataFrame:
    """Return the service payment tiers each person received and the earliest date of each."""
    return payments.groupBy("uid").agg(*tier_aggregates())


def compute_receipt_ranges(payments: DataFrame) -> DataFrame:
    """Return the earliest start date and latest end date per person and payment code."""
    return payments.groupBy("uid", "serv_code").agg(
        F.min("start_date").alias("earliest_receipt"),
        F.max("end_date").alias("latest_receipt"),
    )


def check_pension_spells(
    payments: DataFrame,
    service_spells: DataFrame,
    people: DataFrame,
    period_start: date,
    period_end: date,
) -> DataFrame:
    """Return continuous pension and supplement spells within a period, labelled by ``finding``.

    Every spell is reported as ``paid``. A pension is assumed to indicate a resident with past
    service, so intervals paid ``while serving`` or while ``not resident`` get additional rows.
    """
    paid_spells = (
        payments.filter(F.col("tier") != LUMP_SUM)
        .dropna(subset=spell_sets.DATE_COLUMNS)
        .withColumn("start_date", F.greatest("start_date", F.lit(period_start)))
        .withColumn("end_date", F.least("end_date", F.lit(period_end)))
    )
    paid_spells = materialize(spell_sets.union(paid_spells))
    resident_spells = people.join(paid_spells, "uid", "left_semi").select(
        "uid", F.inline("resident_spells")
    )
    findings = {
        "paid": paid_spells,
        "while serving": spell_sets.intersection(paid_spells, service_spells),
        "not resident": spell_sets.subtract_spells(paid_spells, resident_spells),
    }
    return append(
        *(df.withColumn("finding", F.lit(label)) for label, df in findings.items())
    )


def audit_payment_codes(
    benefits: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize service-related payments by tier and code, flagging those the rules include.

    ``counted`` is 0 for a dormant code that now appears in the data or a code in an unexpected tier.
    """
    audited_codes = (
        *rules.pension_codes,
        *rules.supplement_codes,
        *rules.lump_sum_codes,
        *DORMANT_CODES,
    )
    return (
        benefits.filter(code_in("serv_code", audited_codes))
        .groupBy("tier", F.rtrim("serv_code").alias("serv_code"))
        .agg(
            F.count("*").alias("n_payments"),
            F.count_distinct("uid").alias("n_people"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
        .withColumn("counted", flag(is_service_payment(rules)))
    )
