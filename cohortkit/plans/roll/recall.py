"""Measure the cohort's recall against the roll of people known to have served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag
from cohortkit.functions.people import demographic_columns, is_resident_in_year
from cohortkit.operators.reshape import build_frequency_tables
from cohortkit.plans.service.cohort import (
    FORMER_COLUMN,
    REPORT_YEAR,
    SOURCES,
    explode_sources,
    source_label,
    compute_source_masks,
    add_cohort_status,
)

RESIDENT_COLUMN = f"res_pop_{REPORT_YEAR}"
FLAG_COLUMNS = (RESIDENT_COLUMN, "spine_ind", "identified", FORMER_COLUMN)


def add_member_flags(
    members: DataFrame, people: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Add personal details, cohort indicators and :data:`FLAG_COLUMNS` to each member's row."""
    enriched = add_cohort_status(members.join(people, "uid", "left"), cohort)
    return enriched.withColumn(RESIDENT_COLUMN, flag(is_resident_in_year(REPORT_YEAR)))


def build_summary_tables(
    members: DataFrame,
    people: DataFrame,
    cohort: DataFrame,
    person_key: Column | None = None,
) -> DataFrame:
    """Build eleven stacked frequency tables: two for all members and nine for residents only."""
    is_resident = F.col(RESIDENT_COLUMN) == 1
    overall_dims = {
        "population definition": F.when(is_resident, "In population")
        .when(F.col("spine_ind") == 0, "Not on spine")
        .otherwise("Not in population"),
        f"identified and {FORMER_COLUMN}": F.concat_ws(
            "-", "identified", FORMER_COLUMN
        ),
    }
    resident_dims = {
        "Source": F.when(F.col("identified") == 1, source_label()),
        **demographic_columns(REPORT_YEAR),
    }
    flagged = add_member_flags(members, people, cohort)
    tables = build_frequency_tables(
        flagged, [RESIDENT_COLUMN], {**overall_dims, **resident_dims}, person_key
    )
    return tables.filter(is_resident | F.col("col1").isin(*overall_dims))


def _count_by_source_mask(members: DataFrame, evidence: DataFrame) -> DataFrame:
    """Count ``people`` and roll ``members`` by source mask, which is null without evidence."""
    return (
        compute_source_masks(evidence)
        .join(members.select("uid", F.lit(1).alias("on_roll")), "uid", "full")
        .groupBy("source_mask")
        .agg(F.count("*").alias("people"), F.count("on_roll").alias("members"))
    )


def compute_recall_by_source(members: DataFrame, evidence: DataFrame) -> DataFrame:
    """Compute each source's recall and count the members identified only by that source."""
    in_source = F.bit_get("source_mask", "bit")
    members_found = in_source * F.col("members")
    return (
        _count_by_source_mask(members, evidence)
        .select("*", explode_sources())
        .groupBy("source")
        .agg(
            F.sum(in_source * F.col("people")).alias("n_found"),
            F.sum(members_found).alias("n_on_roll"),
            F.sum(members_found * flag(F.bit_count("source_mask") == 1)).alias(
                "n_sole"
            ),
            F.try_divide(F.sum(members_found), F.sum("members")).alias("recall"),
        )
        .filter(F.col("n_found") > 0)
    )


def compute_recall_by_threshold(members: DataFrame, evidence: DataFrame) -> DataFrame:
    """Compute cohort size and recall when at least ``min_sources`` sources are required."""
    meets_threshold = flag(F.bit_count("source_mask") >= F.col("min_sources"))
    members_retained = F.sum(meets_threshold * F.col("members"))
    return (
        _count_by_source_mask(members, evidence)
        .withColumn("min_sources", F.explode(F.sequence(F.lit(1), F.lit(len(SOURCES)))))
        .groupBy("min_sources")
        .agg(
            F.sum(meets_threshold * F.col("people")).alias("n_found"),
            members_retained.alias("n_on_roll"),
            F.try_divide(members_retained, F.sum("members")).alias("recall"),
        )
        .filter(F.col("n_found") > 0)
    )
