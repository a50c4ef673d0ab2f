"""Compute outcomes per resident and reporting year."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import any_of, case_when, total
from cohortkit.functions.people import age_in_year, is_resident_between
from cohortkit.operators.reshape import append
from cohortkit.plans.disability import histories, levels
from cohortkit.plans.qualifications import awards
from cohortkit.plans.service.cohort import former_status_column
from cohortkit.plans.service.payroll import filter_valid_payments
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release
from cohortkit.sources.schemas import MONEY_TOTAL

OUTCOMES_TABLE = "annual_outcomes"
OUTCOME_KEY = ["ref_year", "uid"]
MAIN_BENEFIT_TIER = 1

# The days of a year (up to 366) are encoded in six 61-bit masks.
N_MASKS, DAYS_PER_MASK = 6, 61


def explode_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Repeat each row once per distinct year, adding a ``ref_year`` column."""
    return df.withColumn("ref_year", F.explode(F.lit(sorted(set(years)))))


def first_day() -> Column:
    """Return 1 January of ``ref_year``."""
    return F.make_date("ref_year", F.lit(1), F.lit(1))


def last_day() -> Column:
    """Return 31 December of ``ref_year``."""
    return F.make_date("ref_year", F.lit(12), F.lit(31))


def count_days_covered(
    periods_df: DataFrame, start_column: str, years: Sequence[int], output_column: str
) -> DataFrame:
    """Count the days per person and year covered by any period from ``start_column`` to ``end_date``.

    Days are encoded as bitmasks, so overlapping periods merge in a partial aggregate without a sort.
    """
    clipped_end = F.when(F.col("end_date") > last_day(), last_day()).otherwise(
        F.col("end_date")
    )
    day_offsets = {
        "first": F.datediff(start_column, first_day()),
        "past_last": F.datediff(clipped_end, first_day()) + 1,
    }
    start_offset, end_offset_exclusive = map(F.col, day_offsets)

    def bit_at(day_offset: Column, mask_index: int) -> Column:
        bit_position = F.least(
            F.greatest(day_offset - mask_index * DAYS_PER_MASK, F.lit(0)),
            F.lit(DAYS_PER_MASK),
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)

    masks = (
        F.bit_or(
            bit_at(end_offset_exclusive, mask_index) - bit_at(start_offset, mask_index)
        )
        for mask_index in range(N_MASKS)
    )
    return (
        explode_years(periods_df.select("uid", start_column, "end_date"), years)
        .withColumns(day_offsets)
        .filter((start_offset < end_offset_exclusive) & (end_offset_exclusive > 0))
        .groupBy(OUTCOME_KEY)
        .agg(total(map(F.bit_count, masks)).alias(output_column))
    )


def build_economic_outcomes(
    release: Release, years: Sequence[int], rules: ServiceRules
) -> DataFrame:
    """Return ``age``, ``earnings`` and ``benefit_days`` per resident and year."""
    return _aggregate_per_resident(release, years, rules, [])


def outcomes(
    release: Release, cohort_df: DataFrame, years: Sequence[int], rules: ServiceRules
) -> DataFrame:
    """Return all outcomes per resident and year. ``cohort_df`` must have a status column per year."""
    is_by_year_end = F.col("event_date") <= last_day()
    hospital_stays_df = release["agency_records"].filter(F.col("dataset") == "hospital")
    disability_df = explode_years(
        levels.build_disability_records(release), years
    ).filter(is_by_year_end)
    awards_df = explode_years(awards.extract_all_awards(release), years).filter(
        is_by_year_end
    )
    former_status = case_when(
        (F.col("ref_year") == year, F.col(former_status_column(year))) for year in years
    )
    extra_indicator_dfs = [
        explode_years(cohort_df, years).select(
            *OUTCOME_KEY, former_status.alias("is_former")
        ),
        count_days_covered(hospital_stays_df, "event_date", years, "hospital_days"),
        histories.get_latest_records(disability_df, OUTCOME_KEY).selectExpr(
            *OUTCOME_KEY, "overall_dv_indication disabled"
        ),
        awards_df.select(*OUTCOME_KEY, awards.LEVEL),
    ]
    outcome_columns = [
        "age",
        "earnings",
        "benefit_days",
        "hospital_days",
        "disabled",
        awards.LEVEL,
    ]
    residents_df = _aggregate_per_resident(release, years, rules, extra_indicator_dfs)
    return residents_df.fillna(0, ["is_former", "hospital_days"]).select(
        *OUTCOME_KEY, "is_former", *outcome_columns
    )


def overwrite_year_partitions(
    df: DataFrame, area: ProjectArea, years: Sequence[int]
) -> DataFrame:
    """Overwrite only the partitions for ``years`` and return the rows as stored."""
    return area.replace_partitions(OUTCOMES_TABLE, df, "ref_year", years)


def _aggregate_per_resident(
    release: Release,
    years: Sequence[int],
    rules: ServiceRules,
    extra_indicator_dfs: Sequence[DataFrame],
) -> DataFrame:
    """Union the indicator tables and aggregate once by person and year, avoiding a join per table."""
    residents_df = (
        explode_years(release["person_details"], years)
        .filter(is_resident_between(first_day(), last_day()))
        .select(
            *OUTCOME_KEY,
            F.lit(True).alias("resident"),
            age_in_year(F.col("ref_year")).alias("age"),
        )
    )
    payment_date = F.col("period_date")
    earnings_df = (
        filter_valid_payments(release["payroll"], rules)
        .filter(
            any_of(
                payment_date.between(date(year, 1, 1), date(year, 12, 31))
                for year in years
            )
        )
        .groupBy(F.year(payment_date).alias("ref_year"), "uid")
        .agg(F.sum("gross").alias("earnings"))
    )
    benefits_df = release["benefit_payments"].filter(F.col("tier") == MAIN_BENEFIT_TIER)
    combined_df = append(
        residents_df,
        earnings_df,
        count_days_covered(benefits_df, "start_date", years, "benefit_days"),
        *extra_indicator_dfs,
    )
    return (
        combined_df.groupBy(OUTCOME_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined_df.columns
                if name not in OUTCOME_KEY
            )
        )
        .filter("resident")
        .drop("resident")
        .withColumns(
            {
                "age": F.col("age").try_cast("int"),
                "earnings": F.zeroifnull("earnings").cast(MONEY_TOTAL),
                "benefit_days": F.zeroifnull("benefit_days"),
            }
        )
    )
