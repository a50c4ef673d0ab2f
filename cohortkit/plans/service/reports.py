"""Reports on how each source identifies cohort members, used to inform inclusion rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.people import demographic_columns, is_resident_in_year
from cohortkit.operators.reshape import (
    build_frequency_tables,
    make_struct,
    stack_structs,
)
from cohortkit.operators.skew import count_copies, salted_join
from cohortkit.plans.service.cohort import (
    REPORT_YEARS,
    explode_sources,
    former_status_column,
    compute_source_masks,
)


def get_first_identification(evidence: DataFrame) -> DataFrame:
    """Return each person's first identification date and source, and their distinct source count."""
    earliest_by_source = evidence.groupBy("uid", "source").agg(
        F.min("start_date").alias("day")
    )
    earliest = F.min(F.when(F.isnotnull("day"), F.struct("day", "source")))
    return earliest_by_source.groupBy("uid").agg(
        earliest["day"].alias("first_date"),
        earliest["source"].alias("first_source"),
        F.count("*").cast("int").alias("n_sources"),
    )


def compute_source_overlap(evidence: DataFrame) -> DataFrame:
    """For each source pair, count the people in each and in both, and compute Jaccard similarity.

    People are pre-aggregated by source bitmask, so the 91 source pairs are exploded over at most
    a few thousand masks rather than over every person.
    """
    mask_counts = (
        compute_source_masks(evidence)
        .groupBy("source_mask")
        .agg(F.count("*").alias("n"))
    )
    n = F.col("n")
    in_a = F.bit_get("source_mask", "a")
    in_b = F.bit_get("source_mask", "b")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    n_both = F.col("n_both")
    return (
        mask_counts.select("*", explode_sources("a", "source_a"))
        .select("*", explode_sources("b", "source_b"))
        .filter(F.col("a") < F.col("b"))
        .groupBy("source_a", "source_b")
        .agg(
            F.sum(n * in_a).alias("n_a"),
            F.sum(n * in_b).alias("n_b"),
            F.sum(n * in_a * in_b).alias("n_both"),
        )
        .filter((n_a > 0) & (n_b > 0))
        .withColumn("jaccard", n_both / (n_a + n_b - n_both))
    )


def summarize_signal_timing(
    signals: DataFrame, employment_dates: DataFrame
) -> DataFrame:
    """Count each source's signals before, during and after defence employment."""
    start_date = F.col("start_date")
    timing = (
        F.when(F.isnull("first_payment"), "never paid")
        .when(start_date.isNull(), "undated")
        .when(F.coalesce("end_date", start_date) < F.col("first_payment"), "before")
        .when(start_date > F.col("last_payment"), "after")
        .otherwise("during")
    )
    signal_counts = count_copies(
        signals.select("uid", "source", "start_date", "end_date")
    )
    return (
        salted_join(signal_counts, employment_dates, ["uid"], "left")
        .groupBy("source", timing.alias("timing"))
        .agg(
            F.sum("n_copies").alias("n_signals"),
            F.count_distinct("uid").alias("n_people"),
        )
    )


def demographic_tables(
    cohort: DataFrame,
    people: DataFrame,
    years: Sequence[int] = REPORT_YEARS,
    person_key: Column | None = None,
) -> DataFrame:
    """Build age, sex and ethnicity frequency tables for residents out of service for at least a year."""
    year_structs = (
        make_struct(
            ref_year=year,
            counts=(F.col(former_status_column(year)) == 1) & is_resident_in_year(year),
        )
        for year in years
    )
    former_members = stack_structs(
        cohort.join(people, "uid"), people.columns, year_structs
    ).filter("counts")
    return build_frequency_tables(
        former_members, ["ref_year"], demographic_columns(F.col("ref_year")), person_key
    )
