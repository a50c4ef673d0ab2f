"""Find source rows with unparseable codes or dates, and duplicate IDs that would fan out joins."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import parse_date_prefix
from cohortkit.functions.flags import any_of
from cohortkit.functions.text import INTEGER_PATTERN
from cohortkit.operators.reshape import append, make_struct, stack_structs
from cohortkit.operators.skew import count_copies, salted_join
from cohortkit.plans.disability.scales import MEASURES
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release
from cohortkit.sources.schemas import SCHEMAS

QUARANTINE_TABLE = "quarantine"

# Maps each agency ID column to the crosswalk dataset in which it must be unique.
UNIQUE_IDS = {
    "moh_uid": "concordance",
    "msd_uid": "concordance",
    "hlfs_uid": "concordance",
    "swn_nbr": "swn",
}


class ValidationCheck(NamedTuple):
    """A row filter (``examines``) and an expression to evaluate on matching rows (``finding``)."""

    examines: Column
    finding: Column


def _build_value_checks() -> dict[str, dict[str, ValidationCheck]]:
    """Build value checks by table. ``finding`` is true for invalid rows; nulls never fail."""
    dataset, all_rows = F.col("dataset"), F.lit(True)
    invalid_answer = any_of(
        ~F.col(f"dif_{measure}").rlike(INTEGER_PATTERN) for measure in MEASURES
    )
    invalid_month = ~F.col("event_month").between(1, 12) | ~F.col("event_year").between(
        1, 9999
    )
    invalid_date = (
        F.isnotnull("completed_text") & parse_date_prefix("completed_text").isNull()
    )
    return {
        "survey_responses": {
            "difficulty_code": ValidationCheck(dataset == "census_2018", invalid_answer)
        },
        "life_events": {
            "registration_month": ValidationCheck(
                dataset.isin("birth", "death"), invalid_month
            )
        },
        "health_assessments": {
            "completed_text": ValidationCheck(
                dataset == "needs_assessment", invalid_date
            )
        },
        "education_records": {
            "provider_code": ValidationCheck(
                all_rows, ~F.col("provider_code").rlike(INTEGER_PATTERN)
            ),
            "award_year": ValidationCheck(
                all_rows, ~F.col("award_year").between(1, 9999)
            ),
        },
    }


def _build_uniqueness_checks() -> dict[str, ValidationCheck]:
    """Build crosswalk checks whose ``finding`` is the ID that must be unique."""
    return {
        name: ValidationCheck(F.col("dataset") == UNIQUE_IDS[name], F.col(name))
        for name in UNIQUE_IDS
    }


def _evaluate_checks(df: DataFrame, checks: Mapping[str, ValidationCheck]) -> DataFrame:
    check_results = (
        make_struct(check_name=name, finding=F.when(check.examines, check.finding))
        for name, check in checks.items()
    )
    in_scope_df = df.filter(any_of(check.examines for check in checks.values()))
    return stack_structs(in_scope_df, df.columns, check_results).filter(
        F.isnotnull("finding")
    )


def get_failing_rows(release: Release) -> DataFrame:
    """Return one row per failure, with ``check_name``, ``source_table`` and the row as JSON."""
    failures_by_table = {
        table: _evaluate_checks(release[table], checks).filter("finding")
        for table, checks in _build_value_checks().items()
    }
    ids_df = _evaluate_checks(release["id_crosswalk"], _build_uniqueness_checks())
    join_keys = ["check_name", "finding"]
    duplicates_df = count_copies(ids_df.select(join_keys)).filter(F.col("n_copies") > 1)
    failures_by_table["id_crosswalk"] = salted_join(
        ids_df, duplicates_df, join_keys, "left_semi"
    )
    return append(
        *(
            df.select(
                "check_name",
                F.lit(table).alias("source_table"),
                F.to_json(F.struct(*release[table].columns)).alias("source_row"),
            )
            for table, df in failures_by_table.items()
        )
    )


def count_checked_rows(release: Release) -> DataFrame:
    """Return the number of rows in scope for each check as ``n_rows``, including zero counts."""
    count_dfs = (
        release[table]
        .agg(
            *(F.count_if(check.examines).alias(name) for name, check in checks.items())
        )
        .unpivot([], list(checks), "check_name", "n_rows")
        for table, checks in {
            **_build_value_checks(),
            "id_crosswalk": _build_uniqueness_checks(),
        }.items()
    )
    return append(*count_dfs)


def validate(release: Release, area: ProjectArea) -> DataFrame:
    """Quarantine failing rows and return the checked and failed row counts for each check."""
    quarantined_df = area.write(
        QUARANTINE_TABLE, get_failing_rows(release), release.stamp(SCHEMAS)
    )
    return (
        append(count_checked_rows(release), quarantined_df)
        .groupBy("check_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("source_table").alias("n_bad"))
    )
