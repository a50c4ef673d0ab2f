"""Functional difficulty histories, built from records with one row per person, source and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cohortkit.functions.dates import quarter_end
from cohortkit.operators.reshape import make_struct, stack_structs
from cohortkit.operators.spells import day_before_next, join_as_of, get_run_starts
from cohortkit.plans.disability.scales import ANY_LEVEL_COLUMN, LEVEL_COLUMNS, MEASURES

TYPE_COLUMN = "func_disability_type"
LEVEL_COLUMN = "func_disability_ind"

SPELL_SCHEMA = StructType(
    [
        StructField("uid", LongType()),
        StructField("record_source", StringType()),
        StructField(TYPE_COLUMN, StringType()),
        StructField(LEVEL_COLUMN, IntegerType()),
        StructField("startdate", DateType()),
        StructField("finishdate", DateType()),
    ]
)
SPELL_KEY = ("uid", "record_source", TYPE_COLUMN, "startdate")
HISTORY_KEY = ("uid", TYPE_COLUMN)

# Maps each spell type to the record column that holds its level.
SPELL_TYPES = {**dict(zip(MEASURES, LEVEL_COLUMNS)), "any": ANY_LEVEL_COLUMN}


def _same_day_tiebreakers() -> list[Column]:
    """Order same-day records so the alphabetically first source sorts last and takes precedence."""
    return [F.desc("record_source")]


def _finish_date() -> Column:
    return day_before_next(HISTORY_KEY, "startdate", _same_day_tiebreakers())


def _unpivot_levels(records: DataFrame) -> DataFrame:
    """Unpivot to one row per record and non-null level.

    Repartitioning before the unpivot shuffles one row per record instead of seven.
    """
    level_structs = (
        make_struct(**{TYPE_COLUMN: spell_type, LEVEL_COLUMN: F.col(name)})
        for spell_type, name in SPELL_TYPES.items()
    )
    id_columns = ["uid", "record_source", F.col("event_date").alias("startdate")]
    return stack_structs(records.repartition("uid"), id_columns, level_structs).filter(
        F.isnotnull(LEVEL_COLUMN)
    )


def get_latest_records(
    records: DataFrame, partition_by: Sequence[str] = ("uid",)
) -> DataFrame:
    """Return the latest record per key (by default, per person), without forward-filling nulls."""
    latest_first_window = Window.partitionBy(*partition_by).orderBy(
        F.desc_nulls_last("event_date"), "record_source"
    )
    return (
        records.withColumn("n", F.row_number().over(latest_first_window))
        .filter(F.col("n") == 1)
        .drop("n")
    )


def spells(records: DataFrame) -> DataFrame:
    """Build spells that last until the person's next observation of that type, from any source."""
    return (
        _unpivot_levels(records)
        .withColumn("finishdate", _finish_date())
        .to(SPELL_SCHEMA)
    )


def drop_empty_spells(spells_df: DataFrame) -> DataFrame:
    """Drop spells that cover no days because they are undated or superseded on their start date."""
    return spells_df.filter(F.col("startdate") <= F.col("finishdate"))


def build_condensed_spells(records: DataFrame) -> DataFrame:
    """Build spells, merging consecutive observations with the same level and source."""
    order_by = ["startdate", *_same_day_tiebreakers()]
    run_starts_df = get_run_starts(
        _unpivot_levels(records), HISTORY_KEY, order_by, [LEVEL_COLUMN, "record_source"]
    )
    return run_starts_df.withColumn("finishdate", _finish_date()).select(
        *SPELL_SCHEMA.names, F.col("run_length").alias("n_observations")
    )


def with_quarter_end_levels(
    quarters_df: DataFrame,
    records: DataFrame,
    level_columns: tuple[str, ...] = tuple(SPELL_TYPES.values()),
    n_tasks: int | None = None,
) -> DataFrame:
    """Add each person's levels as of the last day of each quarter."""
    return join_as_of(
        quarters_df,
        records.select("uid", "record_source", "event_date", *level_columns),
        key="uid",
        day=quarter_end("quarter_start"),
        observed_on="event_date",
        values=level_columns,
        ties=_same_day_tiebreakers(),
        n_tasks=n_tasks,
    )


def count_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between consecutive dated observations, by type and from/to source and level."""
    history_window = Window.partitionBy(*HISTORY_KEY).orderBy(
        "startdate", *_same_day_tiebreakers()
    )
    transitions_df = _unpivot_levels(records.filter(F.isnotnull("event_date"))).select(
        *HISTORY_KEY,
        F.col("record_source").alias("from_source"),
        F.col(LEVEL_COLUMN).alias("from_level"),
        F.lead("record_source").over(history_window).alias("to_source"),
        F.lead(LEVEL_COLUMN).over(history_window).alias("to_level"),
        F.datediff(F.lead("startdate").over(history_window), "startdate").alias("days"),
    )
    return (
        transitions_df.filter(F.isnotnull("to_source"))
        .groupBy(TYPE_COLUMN, "from_source", "from_level", "to_source", "to_level")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("uid").alias("n_people"),
            F.avg("days").alias("mean_days"),
        )
    )
