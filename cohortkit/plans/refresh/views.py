"""Publish and summarize the eight views of a project area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import OPEN_END_DATE
from cohortkit.operators.reshape import append, select_fields
from cohortkit.plans.disability import histories, levels
from cohortkit.plans.disability import jobs as disability
from cohortkit.plans.qualifications import awards
from cohortkit.plans.qualifications import jobs as qualifications
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release

# View name -> (level column, end date column).
VIEW_COLUMNS = {
    **dict.fromkeys(disability.VIEWS, (histories.LEVEL_COLUMN, "finishdate")),
    qualifications.QUARTER_SPELLS_VIEW: (awards.LEVEL, "end_date"),
}


def publish_all_views(release: Release, area: ProjectArea) -> None:
    """Publish the views, first building either of their two base tables if missing or stale."""
    if not area.has(disability.SPELLS_TABLE, release.stamp(levels.INPUTS)):
        disability.build_spells(release, area)
    if not area.has(qualifications.SPELLS_TABLE, release.stamp(qualifications.INPUTS)):
        qualifications.write_spells_table(release, area)
    disability.publish_views(area)
    qualifications.publish_views(area)


def summarize_views(area: ProjectArea) -> DataFrame:
    """Count rows, people and open spells by view and level. An empty view gets one row of zeros."""
    area.attach_views()
    view_dfs = (
        select_fields(
            area.spark.table(view),
            {
                "view_name": view,
                "uid": F.col("uid"),
                "level": F.col(level_col),
                "end": F.col(end_col),
            },
        )
        for view, (level_col, end_col) in VIEW_COLUMNS.items()
    )
    counts_df = (
        append(*view_dfs)
        .groupBy("view_name", "level")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("uid").alias("n_people"),
            F.count_if(F.col("end") == OPEN_END_DATE).alias("n_open"),
        )
    )
    view_names_df = area.spark.range(1).select(
        F.explode(F.lit(list(VIEW_COLUMNS))).alias("view_name")
    )
    return view_names_df.join(counts_df, "view_name", "left").fillna(
        0, ["n_rows", "n_people", "n_open"]
    )
