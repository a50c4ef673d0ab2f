"""Jobs that write and maintain qualification bands on the person-by-quarter master table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cohortkit.operators.concurrency import run_concurrently
from cohortkit.operators.reshape import append
from cohortkit.plans.qualifications import awards, highest
from cohortkit.sources.corrections import TableCorrection, PersonTables, DerivedTable
from cohortkit.sources.project_area import TableLayout, ProjectArea
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize

INPUTS = (*awards.INPUTS, "person_quarters")

SPELLS_TABLE = "highest_qual"
PROVIDERS_TABLE = "qual_level_ent"
MASTER_TABLE = "master_table"
TABLES = (SPELLS_TABLE, PROVIDERS_TABLE, MASTER_TABLE)
DIGESTS_TABLE = f"{MASTER_TABLE}/_digests"
QUARTER_SPELLS_VIEW = "qualification_quarters"
PERSON_BUCKET_LAYOUT = TableLayout(bucket_by="uid")


def update_master(release: Release, area: ProjectArea) -> DataFrame:
    """Update the master table's bands, write the spells and provider tables, and return the master.

    Columns added by other jobs are preserved. The master table is rebuilt from scratch only for a
    different release, or if ``person_quarters`` has changed. It is bucketed by person, so an update
    shuffles only the spells, however wide the master table is.
    """
    # The initial copy of person_quarters gets its own origin stamp, so that it is never mistaken
    # for the finished table.
    origin = release.stamp(INPUTS)
    quarters_origin = release.stamp(["person_quarters"])
    tables = _tables(release, area)
    quarters = release["person_quarters"]
    stored_quarters_origin = area.basis(MASTER_TABLE).get("quarters", quarters_origin)
    if not area.has(MASTER_TABLE) or stored_quarters_origin != quarters_origin:
        area.write(
            MASTER_TABLE,
            quarters,
            quarters_origin,
            tables.new_basis(),
            PERSON_BUCKET_LAYOUT,
        )
    basis = tables.new_basis()
    first_awards = materialize(
        highest.get_first_awards(awards.extract_all_awards(release))
    )
    spells = area.write(SPELLS_TABLE, highest.spells(first_awards), origin, basis)
    master_with_bands = highest.with_bands(area.read(MASTER_TABLE), spells)
    master = area.write(
        MASTER_TABLE, master_with_bands, origin, basis, PERSON_BUCKET_LAYOUT
    )
    providers = highest.get_providers_by_quarter(
        master, highest.build_provider_spells(first_awards, spells)
    )
    facts = append(
        first_awards,
        master.select([name for name in quarters.columns if name in master.columns]),
    )
    write_tasks = [
        partial(area.write, PROVIDERS_TABLE, providers, origin, basis),
        partial(tables.keep_digests, facts, origin, basis),
    ]
    run_concurrently(area.spark, write_tasks)
    publish_views(area)
    return master


def apply_table_corrections(
    release: Release, area: ProjectArea
) -> dict[str, TableCorrection]:
    """Apply inserted, updated and deleted awards and quarters to the three stored tables.

    Unlike :func:`update_master`, this writes only the changed rows and preserves other jobs'
    columns across releases.
    """
    first_awards = highest.get_first_awards(awards.extract_all_awards(release))
    facts = append(first_awards, release["person_quarters"])
    return _tables(release, area).correct(facts, release.stamp(INPUTS))


def write_spells_table(release: Release, area: ProjectArea) -> None:
    """Write only the spells table, leaving the master table unchanged."""
    spells = highest.spells(awards.extract_all_awards(release))
    area.write(
        SPELLS_TABLE, spells, release.stamp(INPUTS), _tables(release, area).new_basis()
    )


def publish_views(area: ProjectArea) -> None:
    """Publish a view of the stored spells aligned to calendar quarters."""
    area.publish(SPELLS_TABLE, {QUARTER_SPELLS_VIEW: highest.QUARTER_SPELLS})


def _tables(release: Release, area: ProjectArea) -> PersonTables:
    """Define how the three stored tables are derived from per-person facts.

    The facts are the union of first awards (non-null ``event_date``) and person-quarter rows
    (null ``event_date``).
    """

    def select_quarters(facts: DataFrame) -> DataFrame:
        return facts.filter("event_date IS NULL").select(
            release["person_quarters"].columns
        )

    def build_master(facts: DataFrame) -> DataFrame:
        return highest.with_bands(select_quarters(facts), highest.spells(facts))

    def build_providers(facts: DataFrame) -> DataFrame:
        provider_spells = highest.build_provider_spells(facts, highest.spells(facts))
        return highest.get_providers_by_quarter(select_quarters(facts), provider_spells)

    tables = [
        DerivedTable(SPELLS_TABLE, ("uid", awards.LEVEL), highest.spells),
        DerivedTable(
            PROVIDERS_TABLE, ("uid", "entity_1", "quarter_start"), build_providers
        ),
        DerivedTable(MASTER_TABLE, ("uid", "quarter_start"), build_master),
    ]
    metadata = {"quarters": release.stamp(["person_quarters"])}
    return PersonTables(area, DIGESTS_TABLE, tables, notes=metadata)
