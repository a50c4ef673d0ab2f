"""Single-pass operators that reshape multiple sources or columns into a common schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import any_of, case_when


class ExtractSpec(NamedTuple):
    """The ``dataset`` values, output fields and row filter for one source in a stacked table.

    ``fields`` maps output names to columns or literals.
    """

    datasets: Sequence[str]
    fields: Mapping[str, object]
    where: Column | bool = True


def wanted_by(*sources: ExtractSpec) -> Column:
    """Build a filter matching any source, with a separate ``dataset`` predicate for pushdown."""
    dataset = F.col("dataset")
    if len(sources) == 1:
        return dataset.isin(*sources[0].datasets) & sources[0].where
    dataset_filter = dataset.isin(
        *(name for source in sources for name in source.datasets)
    )
    return dataset_filter & any_of(map(wanted_by, sources))


def select_fields(df: DataFrame, fields: Mapping[str, object]) -> DataFrame:
    """Select columns and literals, aliased to their output names."""
    return df.select(*_alias_fields(fields))


def extract_sources(df: DataFrame, *sources: ExtractSpec) -> DataFrame:
    """Extract sources with the same output fields from a stacked table in a single scan."""
    fields = sources[0].fields
    if len(sources) > 1:
        conditions = [F.col("dataset").isin(*source.datasets) for source in sources]
        fields = {
            name: case_when(
                zip(conditions, (source.fields[name] for source in sources))
            )
            for name in fields
        }
    return select_fields(df.filter(wanted_by(*sources)), fields)


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*_alias_fields(fields))


def _alias_fields(fields: Mapping[str, object]) -> list[Column]:
    return [F.lit(value).alias(name) for name, value in fields.items()]


def stack_structs(
    df: DataFrame, id_cols: Sequence[Column | str], structs: Iterable[Column]
) -> DataFrame:
    """Explode each row into one row per struct. Unlike ``unpivot``, this preserves partitioning."""
    return df.select(*id_cols, F.inline(F.array(*structs)))


def append(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_frequency_tables(
    people_df: DataFrame,
    group_cols: Sequence[str],
    variables: Mapping[str, Column],
    person_key: Column | None = None,
) -> DataFrame:
    """Build stacked frequency tables of variable (``col1``), value (``val1``) and count (``n``).

    With one row per person, this gives distinct person counts with a single shuffle of partial
    aggregates. Passing a random ``person_key`` adds a ``cell_key``, which is identical for cells
    that contain the same people.
    """
    cells = (
        make_struct(col1=name, val1=value.cast("string"))
        for name, value in variables.items()
    )
    counts_df = (
        stack_structs(
            people_df, [*group_cols, F.lit(person_key).cast("long").alias("key")], cells
        )
        .groupBy(*group_cols, "col1", "val1")
        .agg(F.count("*").alias("n"), F.bit_xor("key").alias("cell_key"))
    )
    return counts_df.drop("cell_key") if person_key is None else counts_df
