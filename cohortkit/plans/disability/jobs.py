"""Build and incrementally update the difficulty record and spell tables in a project area."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortkit.operators.changes import compare_after_changes
from cohortkit.plans.disability import histories, levels
from cohortkit.plans.disability.histories import SPELL_KEY, SPELL_TYPES, TYPE_COLUMN
from cohortkit.sources.corrections import TableCorrection, PersonTables, DerivedTable
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release

RECORDS_TABLE = "functional_disability"
SPELLS_TABLE = "functional_disability_spells"
TABLES = (RECORDS_TABLE, SPELLS_TABLE)
DIGESTS_TABLE = f"{RECORDS_TABLE}/_digests"
RECORD_KEY = ("uid", "record_source", "event_date")
VIEWS = {
    f"disability_{spell_type}": f"SELECT * FROM {{table}} WHERE {TYPE_COLUMN} = '{spell_type}'"
    for spell_type in SPELL_TYPES
}


def build_spells(release: Release, area: ProjectArea) -> DataFrame:
    """Write the record and spell tables, publish the views, and return the spells."""
    _tables(area).build(
        levels.build_linked_observations(release), release.stamp(levels.INPUTS)
    )
    publish_views(area)
    return area.read(SPELLS_TABLE)


def correct_tables(release: Release, area: ProjectArea) -> dict[str, TableCorrection]:
    """Apply a release's inserts, updates and deletes to the stored records and spells."""
    return _tables(area).correct(
        levels.build_linked_observations(release), release.stamp(levels.INPUTS)
    )


def merge_spells(release: Release, area: ProjectArea) -> DataFrame:
    """Update the stored tables and compare each current spell with its previous version."""
    return compare_after_changes(
        *correct_tables(release, area)[SPELLS_TABLE], SPELL_KEY
    )


def publish_views(area: ProjectArea) -> None:
    """Publish one view per spell type, from ``disability_hearing`` to ``disability_any``."""
    area.publish(SPELLS_TABLE, VIEWS)


def _tables(area: ProjectArea) -> PersonTables:
    spells_table = DerivedTable(SPELLS_TABLE, SPELL_KEY, histories.spells)
    records_table = DerivedTable(
        RECORDS_TABLE, RECORD_KEY, levels.worst_per_day, [spells_table]
    )
    return PersonTables(area, DIGESTS_TABLE, [records_table])
