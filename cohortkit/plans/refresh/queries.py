"""Entry points for release-wide operations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans.refresh import migration, reports, views
from cohortkit.plans.refresh.jobs import apply_corrections, refresh_tables
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.mapping import TableMapping
from cohortkit.sources.project import open_project
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release


def release_refresh_run(
    spark: SparkSession,
    release_dir: str,
    output_dir: str | None = None,
    rules: ServiceRules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Write a release's ten tables, resuming any interrupted run, and return their row counts."""
    return refresh_tables(
        *open_project(spark, release_dir, output_dir, database), rules
    )


def apply_release_corrections(
    spark: SparkSession,
    release_dir: str,
    output_dir: str,
    rules: ServiceRules = DEFAULT_RULES,
    database: str | None = None,
) -> DataFrame:
    """Apply source updates, deletes and inserts to the stored cohort and disability tables."""
    return apply_corrections(
        *open_project(spark, release_dir, output_dir, database), rules
    )


def migrate_release(
    spark: SparkSession,
    release_dir: str,
    mapping: Mapping[str, TableMapping],
    output_dir: str | None = None,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Migrate a release with a different schema, build the cohort, and profile the tables."""
    area = ProjectArea(spark, output_dir)
    return migration.migrate(Release(spark, release_dir), mapping, area, rules)


def show_migration_profile(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the table profiles saved by the last migration."""
    return migration.read_stored_profiles(ProjectArea(spark, output_dir))


def show_coding_impact(
    spark: SparkSession,
    release_dir: str,
    spreadsheet_dir: str,
    output_dir: str | None = None,
    rules: ServiceRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the stored reports with newly coded spreadsheets and compare old and new metrics."""
    release = Release(spark, release_dir)
    area = ProjectArea(spark, output_dir)
    return reports.compute_coding_impact(release, spreadsheet_dir, area, rules)


def project_views_publish(
    spark: SparkSession, release_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the disability and qualification views to the project area and summarize them."""
    area = ProjectArea(spark, output_dir)
    views.publish_all_views(Release(spark, release_dir), area)
    return views.summarize_views(ProjectArea(spark.newSession(), area.root))
