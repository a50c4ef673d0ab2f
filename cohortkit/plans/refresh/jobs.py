"""Idempotent release refresh. Stored tables are the only progress state, so a rerun resumes."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.concurrency import run_concurrently
from cohortkit.operators.reshape import append
from cohortkit.plans.disability import jobs as disability
from cohortkit.plans.disability import levels
from cohortkit.plans.qualifications import jobs as qualifications
from cohortkit.plans.roll import jobs as roll
from cohortkit.plans.service import cohort
from cohortkit.plans.service import jobs as service
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.corrections import summarize_corrections
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release

log = logging.getLogger(__name__)

TABLES = (
    *service.TABLES,
    *disability.TABLES,
    *qualifications.TABLES,
    roll.LINKS_TABLE,
    roll.SUMMARY_TABLE,
)

# Source columns that none of the ten tables depends on, so they are optional in a release.
UNUSED_COLUMNS = ("received_at", "voyage_id", "registration_id")


def refresh_tables(
    release: Release, area: ProjectArea, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Validate the release, run incomplete or stale jobs, and return row counts per table.

    A job is skipped if all its tables were fully written from the same rules and the current
    version of its input files. The four jobs that depend only on the release run concurrently,
    followed by the roll summary.
    """
    release.check(UNUSED_COLUMNS)

    def run_if_stale(
        job: Callable[..., object],
        input_tables: Sequence[str],
        output_tables: Sequence[str],
        *job_args: object,
    ) -> None:
        fingerprint = release.stamp(input_tables, *job_args)
        if all(area.has(table, fingerprint) for table in output_tables):
            log.info("already stored: %s", ", ".join(output_tables))
        else:
            job(release, area, *job_args)
            log.info("stored: %s", ", ".join(output_tables))

    independent_jobs = [
        partial(run_if_stale, roll.link_roll, roll.LINK_INPUTS, [roll.LINKS_TABLE]),
        partial(
            run_if_stale,
            qualifications.update_master,
            qualifications.INPUTS,
            qualifications.TABLES,
        ),
        partial(
            run_if_stale, service.build_cohort, cohort.INPUTS, service.TABLES, rules
        ),
        partial(
            run_if_stale, disability.build_spells, levels.INPUTS, disability.TABLES
        ),
    ]
    run_concurrently(release.spark, independent_jobs)
    run_if_stale(roll.summarise_roll, roll.SUMMARY_INPUTS, [roll.SUMMARY_TABLE], rules)

    # Skipped jobs have not registered their views in this session.
    area.attach_views()
    return count_table_rows(area, TABLES)


def apply_corrections(
    release: Release, area: ProjectArea, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Sync the five stored cohort and disability tables with any changes in a release.

    Returns the row counts and change type per table for each person present before or after.
    """
    cohort_changes, disability_changes = run_concurrently(
        release.spark,
        [
            partial(service.correct_tables, release, area, rules),
            partial(disability.correct_tables, release, area),
        ],
    )
    return summarize_corrections(cohort_changes | disability_changes)


def count_table_rows(area: ProjectArea, tables: Sequence[str]) -> DataFrame:
    """Count rows and distinct people per table; ``n_people`` is null without a ``uid`` column."""
    count_dfs = []
    for table_name in tables:
        df = area.read(table_name)
        n_people = (
            F.count_distinct("uid")
            if "uid" in df.columns
            else F.lit(None).cast("bigint")
        )
        count_dfs.append(
            df.agg(
                F.lit(table_name).alias("table_name"),
                F.count("*").alias("n_rows"),
                n_people.alias("n_people"),
            )
        )
    return append(*count_dfs)
