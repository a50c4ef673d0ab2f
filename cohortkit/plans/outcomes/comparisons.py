"""Compare the outcomes of former members with those of other people."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.flags import case_when
from cohortkit.functions.people import age_in_year, is_resident_in_year
from cohortkit.operators.reshape import append, make_struct, stack_structs
from cohortkit.plans.disability import histories
from cohortkit.plans.outcomes import annual
from cohortkit.plans.qualifications import highest
from cohortkit.plans.qualifications.awards import LEVEL, OVERSEAS_LEVEL
from cohortkit.plans.service.cohort import FORMER_COLUMN, REPORT_YEAR

OLDER_MIN_AGE = 65


def _with_cohort_group(df: DataFrame, cohort: DataFrame) -> DataFrame:
    former_members = cohort.filter(F.col(FORMER_COLUMN) == 1).select(
        "uid", F.lit("former").alias("cohort_group")
    )
    return df.join(former_members, "uid", "left").fillna({"cohort_group": "other"})


def _age_band(age: Column) -> Column:
    band = F.when(age >= OLDER_MIN_AGE, f"{OLDER_MIN_AGE}+").otherwise(
        f"under {OLDER_MIN_AGE}"
    )
    return band.alias("age_band")


def compare_disability_rates(
    people: DataFrame, records: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Compute disability rates by cohort group and age band from each resident's latest record.

    Disability rises steeply with age, so ``expected_rate`` gives the rate the group would have if
    each person had the overall disability rate for their birth year.
    """
    latest_records = histories.get_latest_records(
        records.filter(F.col("event_date") <= date(REPORT_YEAR, 12, 31))
    )
    residents = people.filter(
        F.isnotnull("birth_year") & is_resident_in_year(REPORT_YEAR)
    )
    strata = (
        _with_cohort_group(residents.join(latest_records, "uid"), cohort)
        .groupBy("cohort_group", "birth_year")
        .agg(
            F.count("*").alias("people"),
            F.sum("overall_dv_indication").alias("disabled"),
        )
    )
    age_window = Window.partitionBy("birth_year")
    age_specific_rate = F.sum("disabled").over(age_window) / F.sum("people").over(
        age_window
    )
    return (
        strata.withColumn("expected", F.col("people") * age_specific_rate)
        .groupBy("cohort_group", _age_band(age_in_year(REPORT_YEAR)))
        .agg(
            F.sum("people").alias("n_people"),
            F.sum("disabled").alias("n_disabled"),
            (F.sum("disabled") / F.sum("people")).alias("disabled_rate"),
            (F.sum("expected") / F.sum("people")).alias("expected_rate"),
        )
    )


def compare_qualifications(
    quarters: DataFrame,
    awards: DataFrame,
    cohort: DataFrame,
    person_key: Column | None = None,
) -> DataFrame:
    """Count people and distinct providers by quarter, cohort group and qualification band.

    Passing a random ``person_key`` adds a ``cell_key``, which is identical for cells that contain
    the same people.
    """
    level_spells = highest.spells(awards)
    provider_spells = highest.build_provider_spells(awards, level_spells).filter(
        F.isnotnull("provider_code")
    )
    # A single join supports both counts: in each quarter a person has exactly one row with a null
    # provider, plus one row per provider.
    quarter_levels = highest.with_quarter_end_level(
        _with_cohort_group(quarters, cohort), append(level_spells, provider_spells)
    )
    level = F.col(LEVEL)
    band_cases = [
        (level.between(low, high), f"{low}-{high}") for low, high in highest.LEVEL_BANDS
    ]
    band = case_when([*band_cases, (level == OVERSEAS_LEVEL, "overseas")]).otherwise(
        "none"
    )
    counts = quarter_levels.groupBy(
        "quarter_start", "cohort_group", band.alias("band")
    ).agg(
        F.count_if(F.isnull("provider_code")).alias("n_people"),
        F.count_distinct("provider_code").alias("n_providers"),
        F.bit_xor(
            F.when(F.isnull("provider_code"), F.lit(person_key).cast("long"))
        ).alias("key"),
    )
    group_total = F.sum("n_people").over(
        Window.partitionBy("quarter_start", "cohort_group")
    )
    return counts.select(
        "quarter_start",
        "cohort_group",
        "band",
        "n_people",
        (F.col("n_people") / group_total).alias("people_share"),
        "n_providers",
        *([] if person_key is None else [F.col("key").alias("cell_key")]),
    )


def select_comparison_outcomes(outcomes: DataFrame) -> DataFrame:
    """Select the cohort-independent rows and columns used by :func:`compare_weighted_outcomes`."""
    return outcomes.filter(F.isnotnull("age")).select(
        *annual.OUTCOME_KEY, "age", "earnings", "disabled", LEVEL
    )


def compare_weighted_outcomes(
    outcomes: DataFrame, weights_by_year: Mapping[int, DataFrame]
) -> DataFrame:
    """Compute yearly mean outcomes for former members and others, plus a weighted mean for others.

    ``adjusted_gap`` is the difference that remains after balancing the groups on age, sex and
    ethnicity. Null values are excluded per outcome, and a year with no people has zero counts.
    Former member status comes from the weights, so the same outcomes can be reused for any cohort.
    """
    weight_dfs = (
        df.selectExpr(f"{year} AS ref_year", "uid", "is_former", "weight")
        for year, df in weights_by_year.items()
    )
    people = select_comparison_outcomes(outcomes).join(
        append(*weight_dfs), annual.OUTCOME_KEY
    )
    year_placeholders = annual.explode_years(
        outcomes.sparkSession.range(1), list(weights_by_year)
    )
    outcome_cols = {name: F.col(name) for name in ("age", "earnings", "disabled")}
    outcome_cols["degree"] = F.col(LEVEL).between(*highest.DEGREE_BAND).cast("int")
    outcome_structs = (
        make_struct(outcome=name, value=value.cast("double"))
        for name, value in outcome_cols.items()
    )
    former_value, other_value = (
        F.when(F.col("is_former") == status, F.col("value")) for status in (1, 0)
    )
    weight = F.when(other_value.isNotNull(), F.col("weight"))
    weighted_mean = F.try_divide(F.sum(weight * other_value), F.sum(weight))
    return (
        stack_structs(
            append(people, year_placeholders),
            ["ref_year", "is_former", "weight"],
            outcome_structs,
        )
        .groupBy("ref_year", "outcome")
        .agg(
            F.count(former_value).alias("n_former"),
            F.count(other_value).alias("n_other"),
            F.avg(former_value).alias("former_mean"),
            F.avg(other_value).alias("other_mean"),
            weighted_mean.alias("weighted_other_mean"),
            (F.avg(former_value) - weighted_mean).alias("adjusted_gap"),
        )
    )


def compare_by_disability_level(
    economic_outcomes: DataFrame, spells: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compute earnings and benefit receipt by disability type and year-end difficulty level.

    The expected values are what the group would have if each person had the mean for their age.
    """
    year_end_spells = annual.explode_years(spells, years).filter(
        annual.last_day().between(F.col("startdate"), F.col("finishdate"))
    )
    group_cols = ["ref_year", histories.TYPE_COLUMN]
    strata = (
        year_end_spells.join(
            economic_outcomes.filter(F.isnotnull("age")), annual.OUTCOME_KEY
        )
        .groupBy(*group_cols, F.col(histories.LEVEL_COLUMN).alias("level"), "age")
        .agg(
            F.count("*").alias("people"),
            F.sum("earnings").cast("double").alias("earned"),
            F.count_if(F.col("benefit_days") > 0).alias("paid"),
        )
    )
    age_window = Window.partitionBy(*group_cols, "age")
    age_group_share = F.col("people") / F.sum("people").over(age_window)
    expected_cols = {
        f"{name}_at_age": age_group_share * F.sum(name).over(age_window)
        for name in ("earned", "paid")
    }
    return (
        strata.withColumns(expected_cols)
        .groupBy(*group_cols, "level", _age_band(F.col("age")))
        .agg(
            F.sum("people").alias("n_people"),
            (F.sum("earned") / F.sum("people")).alias("mean_earnings"),
            (F.sum("paid") / F.sum("people")).alias("benefit_rate"),
            (F.sum("earned_at_age") / F.sum("people")).alias("expected_earnings"),
            (F.sum("paid_at_age") / F.sum("people")).alias("expected_benefit_rate"),
        )
    )
