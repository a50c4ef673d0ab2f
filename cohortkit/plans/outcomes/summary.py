"""Summarise the analysis table for residents, with subtotals by region and deprivation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.medians import compute_exact_medians
from cohortkit.operators.reshape import make_struct
from cohortkit.operators.skew import salted_join
from cohortkit.plans.disability.scales import ANY_LEVEL_COLUMN, HIGH_LEVEL
from cohortkit.plans.outcomes import assembly
from cohortkit.plans.qualifications.awards import LEVEL
from cohortkit.plans.qualifications.highest import DEGREE_BAND
from cohortkit.plans.service.cohort import FORMER_COLUMN
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize

SUMMARY_TABLE = "master_table_summary"
AREA_COLUMNS = ("region_code", "deprivation_decile")
BREAKDOWNS = {
    "total": (),
    "region": AREA_COLUMNS[:1],
    "deprivation": AREA_COLUMNS[1:],
    "both": AREA_COLUMNS,
}


def summarise(release: Release, rules: ServiceRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate resident metrics by quarter, former-service status and breakdown.

    The metrics cover population, disability, degrees, earnings and employers.
    """
    residents = materialize(
        assembly.build_analysis_table(release, rules, AREA_COLUMNS).filter(
            F.col("resident") == 1
        )
    )
    has_earnings = F.col("earnings") > 0
    metrics = (
        _explode_breakdowns(residents)
        .groupBy("cell")
        .agg(
            F.count("*").alias("n_people"),
            F.count(ANY_LEVEL_COLUMN).alias("n_assessed"),
            F.count_if(F.col(ANY_LEVEL_COLUMN) == HIGH_LEVEL).alias("n_disabled"),
            F.count_if(F.col(LEVEL).between(*DEGREE_BAND)).alias("n_degree"),
            F.count_if(has_earnings).alias("n_earners"),
            F.try_divide(
                F.sum(F.when(has_earnings, F.col("earnings"))).cast("double"),
                F.count_if(has_earnings),
            ).alias("mean_earnings"),
        )
    )
    earners = residents.filter(has_earnings)
    return (
        metrics.join(
            compute_exact_medians(_explode_breakdowns(earners), "cell", "earnings"),
            "cell",
            "left",
        )
        .join(_count_employers(earners, release["payroll"]), "cell", "left")
        .select(
            "cell.*",
            *metrics.columns[1:],
            F.col("median").alias("median_earnings"),
            F.zeroifnull("n_employers").alias("n_employers"),
        )
    )


def _explode_breakdowns(df: DataFrame) -> DataFrame:
    """Explode each row into one row per breakdown, keyed by ``cell``.

    ``cell`` is a struct, so its null fields compare as equal when it is used as a join key.
    """
    cells = (
        make_struct(
            **{name: F.col(name) for name in ("quarter_start", FORMER_COLUMN)},
            breakdown=breakdown,
            **{
                name: F.when(F.lit(name in group_cols), F.col(name))
                for name in AREA_COLUMNS
            },
        )
        for breakdown, group_cols in BREAKDOWNS.items()
    )
    return df.withColumn("cell", F.explode(F.array(*cells)))


def _count_employers(earners: DataFrame, payroll: DataFrame) -> DataFrame:
    """Count distinct employers per cell, deduplicating before exploding into four breakdowns."""
    jobs = (
        assembly.filter_to_quarters(payroll, earners)
        .filter(F.isnotnull("employer_id"))
        .select(
            "uid", F.trunc("period_date", "quarter").alias("quarter"), "employer_id"
        )
    )
    grain_cols = ["quarter_start", FORMER_COLUMN, *AREA_COLUMNS]
    earner_quarters = earners.select(
        "uid", F.trunc("quarter_start", "quarter").alias("quarter"), *grain_cols
    )
    earner_jobs = salted_join(
        jobs, earner_quarters, ["uid", "quarter"], may_broadcast=False
    )
    by_cell = _explode_breakdowns(
        earner_jobs.select(*grain_cols, "employer_id").distinct()
    ).groupBy("cell")
    return by_cell.agg(F.count_distinct("employer_id").alias("n_employers"))
