"""Union, intersection and difference of sets of days, represented as spells (date intervals).

Each set is a DataFrame with a key, ``start_date`` and ``end_date``. Spells include both endpoints
and may overlap or be duplicated; those with null or reversed dates are ignored. A sweep-line
algorithm counts each set's open spells per key, avoiding a range join. Boundaries are aggregated
by day before the shuffle, so the rows per key are bounded by the number of calendar days rather
than the number of spells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.flags import all_of, flag
from cohortkit.operators.reshape import append, make_struct, stack_structs

DATE_COLUMNS = ["start_date", "end_date"]


def sweep_spells(
    spells_df: DataFrame,
    key: str,
    set_names: Sequence[str],
    label: Column,
    day_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each key's maximal runs of the same non-null ``label``, with dates and ``n_days``.

    The ``set_name`` column assigns each spell to one of ``set_names``. ``label`` is an expression
    over boolean columns, one named after each set, that indicate whether the set covers the day.
    ``day_counts`` maps output names to conditions on the same columns, and counts the days in each
    run that satisfy them.
    """
    date_window = Window.partitionBy(key).orderBy("start_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start_event = make_struct(start_date=F.col("start_date"), change=1)
    end_event = make_struct(start_date=F.date_add("end_date", 1), change=-1)
    segments_df = (
        stack_structs(
            spells_df.filter("start_date <= end_date"),
            [key, "set_name"],
            [start_event, end_event],
        )
        .groupBy(key, "start_date")
        .agg(
            *(
                F.sum(flag(F.col("set_name") == name) * F.col("change")).alias(name)
                for name in set_names
            )
        )
        .select(
            key,
            "start_date",
            F.date_sub(F.lead("start_date").over(date_window), 1).alias("end_date"),
            *(
                (F.sum(name).over(cumulative_window) > 0).alias(name)
                for name in set_names
            ),
        )
        .filter(F.isnotnull("end_date"))
        .withColumn("label", label)
        .withColumn(
            "run", flag(~F.col("label").eqNullSafe(F.lag("label").over(date_window)))
        )
        .withColumn("run", F.sum("run").over(cumulative_window))
    )
    n_days = F.datediff("end_date", "start_date") + 1
    conditions = {"n_days": F.lit(True), **(day_counts or {})}
    return (
        segments_df.filter(F.isnotnull("label"))
        .groupBy(key, "run", "label")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            *(
                F.sum(flag(cond) * n_days).cast("int").alias(name)
                for name, cond in conditions.items()
            ),
        )
        .select(key, *DATE_COLUMNS, "label", *conditions)
    )


def union(*dfs: DataFrame, key: str = "uid") -> DataFrame:
    """Return the days covered by any input, as non-overlapping, non-adjacent spells."""
    return _get_spells_where(
        {"any": append(*(df.select(key, *DATE_COLUMNS) for df in dfs))},
        key,
        F.col("any"),
    )


def intersection(*dfs: DataFrame, key: str = "uid") -> DataFrame:
    """Return the days covered by every input, as non-overlapping, non-adjacent spells."""
    dfs_by_name = {f"set_{i}": df for i, df in enumerate(dfs)}
    return _get_spells_where(dfs_by_name, key, all_of(map(F.col, dfs_by_name)))


def subtract_spells(left: DataFrame, right: DataFrame, key: str = "uid") -> DataFrame:
    """Return the days in ``left`` but not ``right``, as non-overlapping, non-adjacent spells."""
    return _get_spells_where(
        {"kept": left, "removed": right}, key, F.col("kept") & ~F.col("removed")
    )


def _get_spells_where(
    dfs_by_name: Mapping[str, DataFrame], key: str, condition: Column
) -> DataFrame:
    tagged_dfs = (
        df.select(key, *DATE_COLUMNS, F.lit(name).alias("set_name"))
        for name, df in dfs_by_name.items()
    )
    return sweep_spells(
        append(*tagged_dfs), key, list(dfs_by_name), F.when(condition, True)
    ).select(key, *DATE_COLUMNS)
