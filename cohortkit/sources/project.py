"""Open a release with the project's manually coded occupation lookup applied."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import text_key
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release

LOOKUP_TABLE = "occupation_lookup"


def open_project(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None,
    database: str | None = None,
) -> tuple[Release, ProjectArea]:
    """Open the release and project area for a job that writes tables."""
    area = ProjectArea(spark, output_dir, database)
    return with_imported_lookup(Release(spark, release_dir), area), area


def open_project_release(
    spark: SparkSession, release_dir: str, output_dir: str | None
) -> Release:
    """Open the release for a read-only report, using the lookup in ``output_dir`` if given."""
    if output_dir is None:
        return Release(spark, release_dir)
    return open_project(spark, release_dir, output_dir)[0]


def with_imported_lookup(release: Release, area: ProjectArea) -> Release:
    """Merge the area's imported lookup into the release's, overriding rows with matching keys."""
    if not area.has(LOOKUP_TABLE):
        return release
    release_lookup_df = release[LOOKUP_TABLE].withColumn(
        "occ_text_raw", text_key("occ_text_raw")
    )
    imported_df = area.read(LOOKUP_TABLE).withColumnRenamed("text_key", "occ_text_raw")
    unmatched_df = release_lookup_df.filter(F.col("occ_text_raw") != "").join(
        imported_df, ["dataset", "occ_text_raw"], "left_anti"
    )
    return release.with_tables(
        {
            LOOKUP_TABLE: imported_df.select(release_lookup_df.columns).unionByName(
                unmatched_df
            )
        }
    )
