"""Maintain spells of overall difficulty from a stream of aged-care assessments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortkit.operators.spells import day_before_next, merge_into_spells
from cohortkit.plans.disability.levels import extract_aged_care_observations
from cohortkit.plans.disability.scales import ANY_LEVEL_COLUMN, LEVEL_COLUMNS
from cohortkit.sources.project_area import ProjectArea
from cohortkit.streaming.runtime import kept, start

SPELLS_TABLE = "aged_care_spells"
SPELLS_SCHEMA = f"uid bigint, startdate date, finishdate date, {ANY_LEVEL_COLUMN} int"
SPELL_KEY = ["uid", "startdate"]


def start_aged_care_spells(
    assessments_df: DataFrame, area: ProjectArea, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts spells into :data:`SPELLS_TABLE`.

    A late-arriving assessment splits the spell that contains it. The stored spells are the only
    state: each micro-batch rebuilds the histories of the people it affects.
    """
    observations_df = extract_aged_care_observations(assessments_df).select(
        "uid",
        F.col("event_date").alias("startdate"),
        F.greatest(*LEVEL_COLUMNS).alias(ANY_LEVEL_COLUMN),
    )
    finish_date = day_before_next(["uid"], "startdate")
    area.declare(SPELLS_TABLE, StructType.fromDDL(SPELLS_SCHEMA))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with kept(
            batch_df.groupBy(SPELL_KEY).agg(
                F.max(ANY_LEVEL_COLUMN).alias(ANY_LEVEL_COLUMN)
            )
        ) as daily_df:
            existing_df = area.read(SPELLS_TABLE, among=daily_df.select("uid"))
            changes_df = merge_into_spells(
                existing_df,
                daily_df,
                key="uid",
                level=ANY_LEVEL_COLUMN,
                finish=finish_date,
            )
            area.upsert(SPELLS_TABLE, changes_df, SPELL_KEY)

    return start(
        observations_df.dropna().writeStream.foreachBatch(upsert_batch),
        area,
        SPELLS_TABLE,
        trigger_interval,
    )
