"""Migrate a release with a different schema into a project area and build the cohort from it."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from decimal import Decimal
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cohortkit.operators.concurrency import run_concurrently
from cohortkit.plans.service import cohort
from cohortkit.plans.service.jobs import COHORT_TABLE, build_cohort
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.sources.mapping import ConversionResult, TableMapping, convert_tables
from cohortkit.sources.project import with_imported_lookup
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release

RESTORED_DIR = "restored"
QUARANTINE_TABLE = "rejected_rows"

PROFILE_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "column_name": pa.string(),
        "n_rows": pa.int64(),
        "n_null": pa.int64(),
        "n_rejected": pa.int64(),
        "control_total": pa.decimal128(38, 2),
    }
)


def migrate(
    source_release: Release,
    mapping: Mapping[str, TableMapping],
    area: ProjectArea,
    rules: ServiceRules,
) -> DataFrame:
    """Restore the six source tables, build the cohort from them, and profile all seven tables."""
    release = restore_tables(source_release, mapping, area, cohort.INPUTS)
    build_cohort(with_imported_lookup(release, area), area, rules, control_totals=True)
    return read_stored_profiles(area)


def restore_tables(
    source_release: Release,
    mapping: Mapping[str, TableMapping],
    area: ProjectArea,
    tables: Collection[str],
) -> Release:
    """Write the given tables in their declared schemas and return a release that uses them.

    Nothing is written unless the mapping covers every declared column. A row with a value that
    cannot be converted losslessly is quarantined, once per failing column. Rejected rows are
    counted while the valid rows are written, so a table is rescanned only if it has any.
    """
    conversions = convert_tables(source_release, mapping, tables)
    restored_area = get_restored_area(area)

    def write_table(name: str, conversion: ConversionResult) -> DataFrame:
        if not conversion.faults:
            return restored_area.write(
                name, conversion.rows, basis={"n_rejected": {}}, control_totals=True
            )
        observation = Observation()
        error_cols = conversion.faults.values()
        error_counts = (
            F.count(error_col).alias(column)
            for column, error_col in conversion.faults.items()
        )
        valid_df = (
            conversion.rows.observe(observation, *error_counts)
            .filter(~_has_any_error(error_cols))
            .drop(*error_cols)
        )

        def write_rejected_rows() -> dict:
            quarantine_dir = area.export_folder(f"{QUARANTINE_TABLE}/{name}")
            _get_rejected_rows(conversion, observation.get).write.parquet(
                quarantine_dir
            )
            return {"n_rejected": observation.get}

        return restored_area.write_audited(name, valid_df, write_rejected_rows)

    restored_dfs = run_concurrently(
        area.spark, (partial(write_table, *item) for item in conversions.items())
    )
    return source_release.with_tables(dict(zip(conversions, restored_dfs)))


def get_restored_area(area: ProjectArea) -> ProjectArea:
    """Return the sub-area that separates restored tables from project tables of the same name."""
    return ProjectArea(area.spark, f"{area.root}/{RESTORED_DIR}")


def read_stored_profiles(area: ProjectArea) -> DataFrame:
    """Return one profile row per column of the restored and cohort tables, using metadata only."""
    area_by_table = {
        **dict.fromkeys(cohort.INPUTS, get_restored_area(area)),
        COHORT_TABLE: area,
    }
    rows = [
        row
        for name, table_area in area_by_table.items()
        for row in _iter_profile_rows(table_area, name)
    ]
    return area.spark.createDataFrame(pa.Table.from_pylist(rows, PROFILE_SCHEMA))


def _has_any_error(error_cols: Iterable[str]) -> Column:
    return reduce(or_, map(F.isnotnull, error_cols), F.lit(False))


def _get_rejected_rows(
    conversion: ConversionResult, n_rejected: Mapping[str, int]
) -> DataFrame:
    """Return rejected rows with column, value and reason, filtering only on columns with errors."""
    error_cols = conversion.faults.values()
    rejected_df = conversion.rows.filter(
        _has_any_error(
            conversion.faults[column] for column, n in n_rejected.items() if n
        )
    )
    return rejected_df.select(
        F.inline(F.array_compact(F.array(*error_cols))), "*"
    ).drop(*error_cols)


def _iter_profile_rows(area: ProjectArea, table_name: str) -> Iterator[dict]:
    profile = area.profile(table_name)
    n_rejected = area.basis(table_name).get("n_rejected", {})
    for column, n_null in profile["n_null"].items():
        total = profile["control_total"].get(column)
        counts = profile["n_rows"], n_null, n_rejected.get(column, 0)
        yield dict(
            zip(
                PROFILE_SCHEMA.names,
                (table_name, column, *counts, total and Decimal(total)),
            )
        )
