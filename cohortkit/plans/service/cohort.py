"""Build the cohort: one row of indicators for each person with any evidence of service.

All sources are unioned into one narrow evidence table, and every indicator is a min or max
aggregate over it. This needs a single shuffle of partial aggregates and no person-level join.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag, literal_map
from cohortkit.operators.reshape import append
from cohortkit.plans.service import payroll, pensions, signals
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.release import Release

# Indicator column names for the sources that record an occupation or an industry.
OCCUPATION_FLAGS = {
    "CEN13": "occ_cen13",
    "CEN18": "occ_cen18",
    "HLFS": "occ_hlfs",
    "GSS18": "occ_gss",
    "ACC": "occ_acc",
    "IMMIG": "occ_immig",
    "Cust": "occ_journey",
    "BIR": "occ_birth",
    "MAR": "occ_marriage",
    "CIV": "occ_civil",
    "DEA": "occ_death",
    "HOSP": "occ_hospital",
}
INDUSTRY_FLAGS = {"CEN13": "ind_cen13", "CEN18": "ind_cen18", "HLFS": "ind_hlfs"}

# The source tables that the cohort is built from.
INPUTS = (
    "survey_responses",
    "agency_records",
    "life_events",
    "occupation_lookup",
    "payroll",
    "benefit_payments",
)

PAYROLL_SOURCE = "IR"
PENSION_SOURCE = "MSD"
# A source's index here is its bit position in ``source_mask``.
SOURCES = tuple(sorted([*OCCUPATION_FLAGS, PAYROLL_SOURCE, PENSION_SOURCE]))
# Free-text sources. Only these depend on the occupation lookup.
TEXT_SOURCES = ("HOSP", *signals.REGISTRATION_SOURCES.values())

# The reporting years, the primary reporting year, and its former-member status column.
REPORT_YEARS = (2019, 2021)
REPORT_YEAR = REPORT_YEARS[-1]
FORMER_COLUMN = f"former_1_year_{REPORT_YEAR}"

# Indicator columns for each evidence type, and the published label for each combination of types.
EVIDENCE_TYPE_FLAGS = {
    "occupation": ("occ_any",),
    "industry": tuple(INDUSTRY_FLAGS.values()),
    "pensions": ("msd_anypayment",),
    "employment": ("ir_prevemployee", "ir_currentemployee"),
}
EVIDENCE_TYPE_LABELS = {
    "": "Not found",
    "occupation": "Only occupation",
    "industry": "Only industry",
    "pensions": "Only pensions",
    "employment": "Only employees",
    "occupation industry": "Occupation and industry",
    "occupation pensions": "Occupation and Pensions",
    "occupation employment": "Occupation and employees",
    "industry pensions": "Industry and pensions",
    "industry employment": "Industry and employee",
    "pensions employment": "Employee and pensions",
}
MULTIPLE_TYPES_LABEL = "Three or more sources"


def former_status_column(year: int) -> str:
    """Return the name of the flag for people at least a year out of service as ``year`` starts."""
    return f"former_1_year_{year}"


def add_report_year_cutoffs(
    years: Iterable[int], rules: ServiceRules = DEFAULT_RULES
) -> ServiceRules:
    """Return a copy of ``rules`` with a default cut-off for each of ``years`` that lacks one."""
    cutoffs = {former_status_column(year): date(year - 1, 1, 1) for year in years}
    return replace(rules, former_cutoffs={**cutoffs, **rules.former_cutoffs})


def evidence(release: Release, rules: ServiceRules = DEFAULT_RULES) -> DataFrame:
    """Union signals, defence payments and service pensions into one evidence table.

    Columns: ``uid``, ``source``, ``start_date``, ``occ_flag``, ``ind_flag``, and for pensions
    ``tier``, ``serv_code`` and ``end_date``. Duplicate rows may occur and carry no meaning.
    """
    # Deduplicate the lookup so that text coded multiple times does not fan out the join.
    lookup = signals.deduplicate_military_lookup(release["occupation_lookup"])
    occupations = append(
        signals.extract_single_row_signals(release, lookup, rules),
        signals.extract_visa_application_signals(release["agency_records"], rules),
    )
    return append(
        occupations.select("uid", "source", "start_date", "occ_flag", "ind_flag"),
        payroll.filter_defence_payments(release["payroll"], rules).select(
            "uid",
            F.lit(PAYROLL_SOURCE).alias("source"),
            F.col("period_date").alias("start_date"),
        ),
        pensions.get_service_payments(release["benefit_payments"], rules)
        .select("uid", "start_date", "tier", "serv_code", "end_date")
        .withColumn("source", F.lit(PENSION_SOURCE)),
    )


def recode_evidence(
    evidence_rows: DataFrame, release: Release, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Update :func:`evidence` built with another occupation lookup to use this release's lookup.

    Only the :data:`TEXT_SOURCES` are recomputed.
    """
    lookup = signals.deduplicate_military_lookup(release["occupation_lookup"])
    recoded = append(
        signals.extract_hospital_signals(release["agency_records"], lookup, rules),
        signals.extract_life_event_signals(release["life_events"], lookup),
    )
    unaffected = evidence_rows.filter(~F.col("source").isin(*TEXT_SOURCES))
    return append(
        unaffected,
        recoded.select("uid", "source", "start_date", "occ_flag", "ind_flag"),
    )


def indicators(
    evidence_rows: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate evidence to one row per person; an indicator is null if its source has no evidence.

    People who were never on the defence payroll count as former members at every cut-off.
    """
    occ_flag = F.col("occ_flag")
    ind_flag = F.col("ind_flag")
    source = F.col("source")
    pay_date = F.when(source == PAYROLL_SOURCE, F.col("start_date"))
    return evidence_rows.groupBy("uid").agg(
        *(
            F.max(F.when(source == s, occ_flag)).alias(name)
            for s, name in OCCUPATION_FLAGS.items()
        ),
        F.max(occ_flag).alias("occ_any"),
        *(
            F.max(F.when(source == s, ind_flag)).alias(name)
            for s, name in INDUSTRY_FLAGS.items()
        ),
        *pensions.tier_aggregates(),
        *payroll.status_flag_aggregates(pay_date, rules),
        *(
            (1 - flag(F.max(pay_date) >= cutoff)).alias(name)
            for name, cutoff in rules.former_cutoffs.items()
        ),
        *payroll.year_flag_aggregates(pay_date, rules),
    )


def build_service_cohort(
    release: Release, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Build the service cohort from a release."""
    return indicators(evidence(release, rules), rules)


def add_cohort_status(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Left join the cohort on ``uid``; ``identified`` and :data:`FORMER_COLUMN` default to 0."""
    joined = df.join(cohort.withColumn("identified", F.lit(1)), "uid", "left")
    return joined.fillna(0, ["identified", FORMER_COLUMN])


def compute_source_masks(evidence_rows: DataFrame) -> DataFrame:
    """Compute each person's ``source_mask``, a bitmask of the :data:`SOURCES` they appear in."""
    source_bit = literal_map({name: 1 << i for i, name in enumerate(SOURCES)})[
        F.col("source")
    ]
    return evidence_rows.groupBy("uid").agg(F.bit_or(source_bit).alias("source_mask"))


def explode_sources(bit_col: str = "bit", name_col: str = "source") -> Column:
    """Return a generator expression with one row per source: its bit position and its name."""
    return F.posexplode(F.lit(list(SOURCES))).alias(bit_col, name_col)


def source_label(strict: bool = False) -> Column:
    """Return a label for the evidence types that identified a cohort member.

    By default any record counts, even one flagged 0: someone who only reported the defence industry
    in a census also has an occupation record there. ``strict`` requires a flag of 1.
    """
    matched_types = []
    for evidence_type, flag_columns in EVIDENCE_TYPE_FLAGS.items():
        max_flag = F.array_max(F.array(*flag_columns))
        matched_types.append(
            F.when(max_flag == 1 if strict else max_flag.isNotNull(), evidence_type)
        )
    label = literal_map(EVIDENCE_TYPE_LABELS)[F.concat_ws(" ", *matched_types)]
    return F.coalesce(label, F.lit(MULTIPLE_TYPES_LABEL))
