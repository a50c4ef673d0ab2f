"""Bootstrap confidence intervals for source recall and outcome gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag
from cohortkit.operators.bootstrap import (
    compute_percentile_intervals,
    compute_replicate_sums,
)
from cohortkit.operators.reshape import make_struct, stack_structs
from cohortkit.plans.outcomes.annual import explode_years
from cohortkit.plans.service.cohort import SOURCES, compute_source_masks
from cohortkit.sources.scratch import materialize

# Factors that scale each outcome to an integer, so that its sums are exact.
OUTCOME_SCALE_FACTORS = {
    "earnings": 100,
    "benefit_days": 1,
    "hospital_days": 1,
    "disabled": 1,
}
# Fractional values are summed as decimals, so the result does not depend on summation order.
EXACT_DECIMAL_TYPE = "decimal(38,14)"


def bootstrap_recall(members: DataFrame, evidence: DataFrame, seed: int) -> DataFrame:
    """Bootstrap recall, the share of members identified, for each source (``item``) in ``evidence``."""
    people = materialize(
        members.select("uid").join(compute_source_masks(evidence), "uid", "left")
    )
    source_flags = {
        name: F.bit_get("source_mask", F.lit(bit)) for bit, name in enumerate(SOURCES)
    }
    replicate_sums = compute_replicate_sums(
        people, "uid", [], {"size": F.lit(1), **source_flags}, seed
    )
    recall_structs = (
        make_struct(item=name, value=F.try_divide(name, "size")) for name in SOURCES
    )
    intervals = compute_percentile_intervals(
        stack_structs(replicate_sums, ["replicate", "size"], recall_structs), ["item"]
    )
    sources = evidence.select(F.col("source").alias("item")).distinct()
    return sources.join(intervals, "item", "left").fillna(0, "n_people")


def gaps(outcomes: DataFrame, years: Sequence[int], seed: int) -> DataFrame:
    """Bootstrap former members' mean excess over the mean for their age, by year and outcome (``item``).

    Age-specific means are recomputed in every replicate, so the intervals include their uncertainty.
    """
    measures = {}
    for name, scale in OUTCOME_SCALE_FACTORS.items():
        for group, group_flag in {
            "all": F.lit(1),
            "former": flag(F.col("is_former") == 1),
        }.items():
            measures[f"{name}_n_{group}"] = group_flag * flag(F.isnotnull(name))
            measures[f"{name}_sum_{group}"] = group_flag * F.col(name) * scale
    people = materialize(outcomes.filter(F.isnotnull("age")))
    sums_by_age = compute_replicate_sums(
        people, "uid", ["ref_year", "age"], measures, seed
    )

    gap_structs = []
    for name, scale in OUTCOME_SCALE_FACTORS.items():
        n_former = F.col(f"{name}_n_former")
        age_mean = F.try_divide(f"{name}_sum_all", f"{name}_n_all")
        excess = (F.col(f"{name}_sum_former") - n_former * age_mean).cast(
            EXACT_DECIMAL_TYPE
        )
        gap = F.try_divide(F.sum(excess).cast("double"), F.sum(n_former) * scale)
        gap_structs.append(
            make_struct(item=name, size=F.sum(f"{name}_n_all"), value=gap)
        )
    replicates = (
        sums_by_age.groupBy("ref_year", "replicate")
        .agg(F.array(*gap_structs).alias("figures"))
        .select("ref_year", "replicate", F.inline("figures"))
    )
    year_outcome_grid = explode_years(outcomes.sparkSession.range(1), years).select(
        "ref_year", F.explode(F.lit(list(OUTCOME_SCALE_FACTORS))).alias("item")
    )
    intervals = compute_percentile_intervals(replicates, year_outcome_grid.columns)
    return year_outcome_grid.join(intervals, year_outcome_grid.columns, "left").fillna(
        0, "n_people"
    )
