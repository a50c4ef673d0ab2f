"""Map a release with schema drift onto the declared schemas.

Handles renamed, retyped and dropped columns, and renamed or split tables. A mapping is a TOML
document with a section for each table that differs::

    [payroll]
    renamed = { uid = "person_id" }

    [agency_records]
    lost = ["voyage_id"]

    [survey_responses.parts]
    survey_responses = {}
    social_2021 = { dataset = "social_2021" }

Type changes need no entry: values are cast to the declared type, and a row is rejected if a cast
is lossy. Source columns that are not in the declared schema are ignored.
"""

from __future__ import annotations

import tomllib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from cohortkit.operators.reshape import append, make_struct
from cohortkit.sources.release import Release, ReleaseError
from cohortkit.sources.schemas import SCHEMAS

# Matches plain integer strings of up to 18 digits, which always fit in a bigint.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"


@dataclass(frozen=True)
class TableMapping:
    """Source-to-target mapping for one declared table.

    ``renamed`` maps declared column names to source names. Columns in ``lost`` are set to null.
    ``parts`` maps each source table to be unioned to constant values for the declared columns it
    lacks. It defaults to a single source table with the declared name.
    """

    renamed: Mapping[str, str] = field(default_factory=dict)
    lost: Collection[str] = ()
    parts: Mapping[str, Mapping[str, object]] = field(default_factory=dict)


class ConversionResult(NamedTuple):
    """A table's ``rows`` cast to the declared schema, and the names of its cast error columns.

    ``faults`` maps each cast column to its error column, which is null if the cast is lossless
    and otherwise holds a struct of ``column_name``, ``value`` and ``reason``.
    """

    rows: DataFrame
    faults: dict[str, str]


def read_mapping(text: str) -> dict[str, TableMapping]:
    """Parse table mappings from a TOML document."""
    return {
        table: TableMapping(**section) for table, section in tomllib.loads(text).items()
    }


def convert_tables(
    source_release: Release,
    mapping: Mapping[str, TableMapping],
    tables: Collection[str],
) -> dict[str, ConversionResult]:
    """Lazily convert tables to their declared schemas.

    Raises a single :class:`ReleaseError` listing every error that prevents the conversion.
    """
    errors = [
        f"table {name} is mapped but not declared" for name in mapping.keys() - SCHEMAS
    ]
    results = {}
    for table in tables:
        table_mapping, target_schema = mapping.get(
            table, TableMapping()
        ), StructType.fromDDL(SCHEMAS[table])
        part_dfs, error_columns = [], {}
        for part, constants in (table_mapping.parts or {table: {}}).items():
            unknown_columns = {
                *table_mapping.renamed,
                *table_mapping.lost,
                *constants,
            } - set(target_schema.names)
            errors += [
                f"{table}.{name} is mapped but not declared"
                for name in sorted(unknown_columns)
            ]
            try:
                df = source_release.spark.read.parquet(source_release.path(part))
                source_columns = _resolve_source_columns(
                    df, target_schema, table_mapping, constants
                )
                if missing_columns := [
                    name for name in target_schema.names if name not in source_columns
                ]:
                    errors += [
                        f"{part}.{name} is neither found, mapped nor lost"
                        for name in missing_columns
                    ]
                    continue
                df, part_error_columns = _convert_table(
                    df.select(*source_columns.values()), target_schema
                )
            except AnalysisException as exc:
                errors.append(f"table {part} cannot be used ({exc.getCondition()})")
            else:
                part_dfs.append(df)
                error_columns |= part_error_columns
        if part_dfs:
            results[table] = ConversionResult(append(*part_dfs), error_columns)
    if errors:
        raise ReleaseError(
            f"release {source_release.location} is unusable: {'; '.join(errors)}"
        )
    return results


def _resolve_source_columns(
    df: DataFrame,
    target_schema: StructType,
    table_mapping: TableMapping,
    constants: Mapping[str, object],
) -> dict[str, Column]:
    """Return the source expression for each resolvable column, aliased to its declared name."""
    source_columns = {}
    for target_field in target_schema:
        name = target_field.name
        if name in constants or name in table_mapping.lost:
            source_columns[name] = (
                F.lit(constants.get(name)).cast(target_field.dataType).alias(name)
            )
        elif (source_name := table_mapping.renamed.get(name, name)) in df.columns:
            source_columns[name] = df[f"`{source_name}`"].alias(name)
    return source_columns


def _convert_table(df: DataFrame, target_schema: StructType) -> ConversionResult:
    column_exprs, error_columns = {}, {}
    for target_field, source_field in zip(target_schema, df.schema):
        name = target_field.name
        value = df[target_field.name]
        type_name = target_field.dataType.simpleString()
        if source_field.dataType.simpleString() != type_name:
            column_exprs[name], is_lossless = _cast_with_round_trip_check(
                value, source_field.dataType, target_field.dataType
            )
            reason = F.when(
                column_exprs[name].isNull(), f"cannot be read as {type_name}"
            )
            reason = reason.when(~is_lossless, f"would change as {type_name}")
            cast_error = make_struct(
                column_name=name, value=value.cast("string"), reason=reason
            )
            error_columns[name] = f"_fault_{name}"
            column_exprs[error_columns[name]] = F.when(
                value.isNotNull() & reason.isNotNull(), cast_error
            )
    return ConversionResult(df.withColumns(column_exprs), error_columns)


def _cast_with_round_trip_check(
    value: Column, source_type: DataType, target_type: DataType
) -> tuple[Column, Column]:
    """Return the cast value (null on failure) and whether casting it back gives the original.

    Strings cast to integers or decimals are compared numerically, so ``12.50`` equals ``12.5``.
    """
    if isinstance(source_type, StringType) and isinstance(
        target_type, IntegralType | DecimalType
    ):
        decimal_value = value.try_cast(DecimalType(38, 18))
        converted = decimal_value.try_cast(target_type)
        is_precision_preserved = value.try_cast("double") == decimal_value.cast(
            "double"
        )
        is_lossless = (
            converted.cast(DecimalType(38, 18)).eqNullSafe(decimal_value)
            & is_precision_preserved
        )
        if isinstance(target_type, DecimalType):
            return converted, is_lossless
        # Fast path: plain integer strings cannot lose precision, so skip the costly decimal cast.
        is_plain_integer = value.rlike(INTEGER_PATTERN)
        return (
            F.when(is_plain_integer, value.try_cast(target_type)).otherwise(converted),
            is_plain_integer | is_lossless,
        )
    converted = value.try_cast(target_type)
    return converted, converted.try_cast(source_type).eqNullSafe(value)
