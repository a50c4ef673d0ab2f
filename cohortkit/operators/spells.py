"""Operators for spells: closed date intervals during which a state applies to a person.

The window functions here partition by key, so callers should first aggregate to a date-based
grain, such as person, source and day. This keeps each key small enough for one task, regardless
of its raw row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.dates import OPEN_END_DATE
from cohortkit.functions.flags import flag
from cohortkit.operators.reshape import append
from cohortkit.operators.skew import repartition_by_keys


def day_before_next(
    keys: Sequence[str], start_col: str, ties: Sequence[Column] = ()
) -> Column:
    """Return the end date of an observation that is valid until the key's next observation.

    Null dates sort first. Among same-day observations, the last in ``ties`` order takes precedence
    and the others end the day before they start. The final observation is open-ended. An
    observation dated ``OPEN_END_DATE`` is a placeholder and does not close the previous spell.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, *ties)
    previous_day = F.when(F.col(start_col) == OPEN_END_DATE, OPEN_END_DATE).otherwise(
        F.date_sub(start_col, 1)
    )
    return F.lead(previous_day, 1, OPEN_END_DATE).over(window)


def merge_into_spells(
    spells_df: DataFrame,
    observations_df: DataFrame,
    *,
    key: str,
    level: str,
    finish: Column,
) -> DataFrame:
    """Return the spells (``startdate`` to ``finishdate``) to upsert for new observations.

    Observations have the spell schema without ``finishdate``, which is computed by ``finish``.
    Existing spells also serve as observations, so history is rebuilt from the spells alone and only
    spells for the affected keys are required. Observations that differ only in ``level`` are
    deduplicated to the highest level, which makes the merge idempotent.
    """
    dedup_cols = [name for name in observations_df.columns if name != level]
    rebuilt_df = (
        append(spells_df.withColumn("_level", F.col(level)), observations_df)
        .repartition(key)
        .groupBy(*dedup_cols)
        .agg(
            F.max(level).alias(level),
            F.max("_level").alias("_level"),
            F.max("finishdate").alias("_finish"),
        )
        .withColumn("finishdate", finish)
    )
    is_unchanged = F.equal_null(level, "_level") & F.equal_null("finishdate", "_finish")
    return rebuilt_df.filter(~is_unchanged).select(spells_df.columns)


def get_run_starts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """Return the first row of each run of consecutive equal ``values``, with its ``run_length``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state = F.struct(*values)
    numbered_df = df.select(
        "*",
        F.row_number().over(window).alias("_position"),
        (F.count("*").over(unbounded_window) + 1).alias("_past_end"),
        state.eqNullSafe(F.lag(state).over(window)).alias("_continues"),
    )
    next_start = F.coalesce(F.lead("_position").over(window), "_past_end")
    return numbered_df.filter(~F.col("_continues")).select(
        *df.columns, (next_start - F.col("_position")).alias("run_length")
    )


def number_month_runs(
    months_df: DataFrame, key: str, month_col: str, output_col: str
) -> DataFrame:
    """Number each key's runs of consecutive months from 1. Rows must be unique by key and month."""
    window = Window.partitionBy(key).orderBy(month_col)
    is_consecutive = F.add_months(F.lag(month_col).over(window), 1).eqNullSafe(
        F.col(month_col)
    )
    return months_df.withColumn(output_col, flag(~is_consecutive)).withColumn(
        output_col, F.sum(output_col).over(window).cast("int")
    )


def build_running_max_spells(
    events_df: DataFrame, key: str, level: str, day: str
) -> DataFrame:
    """Build spells (``start_date`` to ``end_date``) of each key's running maximum level.

    Only the earliest date of each level is needed, so each key has at most one row per level.
    """
    first_dates_df = (
        events_df.filter(F.isnotnull(day))
        .groupBy(key, level)
        .agg(F.min(day).alias("start_date"))
    )
    level_window = Window.partitionBy(key).orderBy(F.desc(level))
    higher_level_start = F.min("start_date").over(
        level_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_dates_df.withColumn("end_date", F.date_sub(higher_level_start, 1))
        .filter(F.isnull("end_date") | (F.col("start_date") <= F.col("end_date")))
        .withColumn("end_date", F.coalesce("end_date", F.lit(OPEN_END_DATE)))
    )


def join_covering_spells(
    df: DataFrame, spells_df: DataFrame, key: str, day: Column, how: str = "left"
) -> DataFrame:
    """Range join each row to its key's spells where ``start_date <= day <= end_date``.

    Intended for a few spells per key. For long histories, use :func:`join_as_of`.
    """
    spells_df = spells_df.withColumnsRenamed(
        {key: "_key", "start_date": "_start", "end_date": "_end"}
    )
    join_condition = (F.col(key) == F.col("_key")) & day.between(
        F.col("_start"), F.col("_end")
    )
    return df.join(spells_df, join_condition, how).drop("_key", "_start", "_end")


def join_as_of(
    df: DataFrame,
    observations_df: DataFrame,
    *,
    key: str,
    day: Column,
    observed_on: str,
    values: Sequence[str],
    ties: Sequence[Column] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Add the latest non-null observation as of ``day``, independently for each of ``values``.

    The inputs are unioned, sorted per key and forward-filled, which avoids joining each row to
    every observation. Among same-day observations, the last in ``ties`` order takes precedence.
    Observations with a null date are ignored. ``n_tasks`` sets the number of partitions for the
    sort; by default Spark chooses it.
    """
    timeline_df = append(
        df.withColumns({"_day": day, "_asks": F.lit(True)}),
        observations_df.filter(F.isnotnull(observed_on)).withColumns(
            {"_day": F.col(observed_on), "_asks": F.lit(False)}
        ),
    )
    timeline_df = repartition_by_keys(timeline_df, n_tasks, key)
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy("_day", "_asks", *ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_values = (
        F.last(name, ignorenulls=True).over(cumulative_window).alias(name)
        for name in values
    )
    return (
        timeline_df.select(*df.columns, *latest_values, "_asks")
        .filter("_asks")
        .drop("_asks")
    )
