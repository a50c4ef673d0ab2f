"""Incrementally sync stored tables with releases that insert, update and delete rows.

A job first reduces a release to *facts*: narrow rows keyed by ``uid``, after all filters, lookups
and crosswalks. A person's stored rows depend only on that person's facts. People are hashed into
buckets, and a digest of each bucket's facts is stored alongside the tables. Changes in a later
release are detected by comparing digests, independently of load times, row counts and file names.
Only changed buckets are recomputed, and only changed rows are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.changes import (
    ACTION_COLUMN,
    compute_changes,
    summarize_changes_by_person,
)
from cohortkit.operators.concurrency import run_concurrently
from cohortkit.operators.reshape import append
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.scratch import free_materialized, materialize

# Caps the size of both the digest table and the broadcast list of changed buckets.
N_BUCKETS = 1 << 20

Transform = Callable[[DataFrame], DataFrame]


class DerivedTable(NamedTuple):
    """A table definition: its unique ``key``, ``derive`` transform and downstream tables."""

    name: str
    key: Sequence[str]
    derive: Transform
    dependants: Sequence[DerivedTable] = ()

    def names(self) -> Iterator[str]:
        """Yield the names of this table and all its downstream tables."""
        yield self.name
        for dependant in self.dependants:
            yield from dependant.names()


class TableCorrection(NamedTuple):
    """A table's snapshot ``before`` a correction, and the ``changes`` written to it."""

    before: DataFrame
    changes: DataFrame


@dataclass(frozen=True)
class PersonTables:
    """The output ``tables`` of one job, derived from its facts under the given ``rules``.

    Each run writes its own metadata (the *basis*) to the tables and to the ``digests`` table. An
    interrupted run leaves the metadata inconsistent, so the next correction ignores the digests
    and recomputes every bucket. Job-specific ``notes`` are stored in the same metadata.
    """

    area: ProjectArea
    digests: str
    tables: Sequence[DerivedTable]
    rules: object = None
    notes: Mapping[str, str] = field(default_factory=dict)

    def build(
        self,
        facts_df: DataFrame,
        origin: str,
        control_totals: bool = False,
        is_materialized: bool = False,
    ) -> None:
        """Build and write all tables in full, optionally profiling them with ``control_totals``.

        If ``is_materialized``, the caller owns the stored facts, so they are not copied or freed.
        """
        facts_df, run_metadata = (
            facts_df if is_materialized else materialize(facts_df)
        ), self.new_basis()

        def write_table(table: DerivedTable, source_df: DataFrame) -> None:
            derived_df = table.derive(source_df)
            stored_df = self.area.write(
                table.name,
                derived_df,
                origin,
                run_metadata,
                control_totals=control_totals,
            )
            for dependant in table.dependants:
                write_table(dependant, stored_df)

        write_digests = partial(self.keep_digests, facts_df, origin, run_metadata)
        write_tasks = (partial(write_table, table, facts_df) for table in self.tables)
        run_concurrently(self.area.spark, [*write_tasks, write_digests])
        if not is_materialized:
            free_materialized(facts_df)

    def correct(self, facts_df: DataFrame, origin: str) -> dict[str, TableCorrection]:
        """Incrementally update the stored tables to match a full build.

        Raises ``ValueError`` if they were built under different rules. Columns added by other jobs
        are preserved, and are null in inserted rows.
        """
        snapshots = {
            name: self.area.read(name)
            for table in self.tables
            for name in table.names()
        }
        stored_metadata = [self.area.basis(name) for name in snapshots]
        if any(
            metadata.get("rules", repr(self.rules)) != repr(self.rules)
            for metadata in stored_metadata
        ):
            raise ValueError(
                f"{', '.join(snapshots)} were built under other rules; build them anew"
            )
        facts_df, run_metadata = materialize(facts_df), self.new_basis()
        digests_df = compute_bucket_digests(facts_df)
        changed_buckets_df = None
        if all(
            metadata and metadata == self.area.basis(self.digests)
            for metadata in stored_metadata
        ):
            digest_changes_df = compute_changes(
                self.area.read(self.digests), digests_df, ["bucket"]
            )
            changed_buckets_df = materialize(digest_changes_df.select("bucket"))
            if changed_buckets_df.isEmpty():
                return {
                    name: self._confirmed(name, df, origin)
                    for name, df in snapshots.items()
                }
        filter_changed_buckets = partial(in_buckets, buckets=changed_buckets_df)
        corrections = {}

        def upsert_table(table: DerivedTable, source_df: DataFrame) -> None:
            derived_df = (
                materialize(table.derive(source_df))
                if table.dependants
                else table.derive(source_df)
            )
            changes_df = compute_changes(
                self.area.read_part(table.name, filter_changed_buckets),
                derived_df,
                table.key,
            )
            written_df = self.area.upsert(
                table.name, changes_df, table.key, origin, run_metadata
            )
            corrections[table.name] = TableCorrection(snapshots[table.name], written_df)
            for dependant in table.dependants:
                upsert_table(dependant, derived_df)

        write_digests = partial(
            self.area.write, self.digests, digests_df, origin, run_metadata
        )
        write_tasks = (
            partial(upsert_table, table, filter_changed_buckets(facts_df))
            for table in self.tables
        )
        run_concurrently(self.area.spark, [*write_tasks, write_digests])
        return corrections

    def new_basis(self) -> dict:
        """Return metadata for a new run. Jobs that write tables directly must set it on each."""
        return {**self.notes, "rules": repr(self.rules), "run": uuid.uuid4().hex}

    def keep_digests(
        self, facts_df: DataFrame, origin: str, run_metadata: dict
    ) -> None:
        """Write the bucket digests of the facts from which this run's tables are derived."""
        self.area.write(
            self.digests, compute_bucket_digests(facts_df), origin, run_metadata
        )

    def _confirmed(self, name: str, df: DataFrame, origin: str) -> TableCorrection:
        self.area.confirm(name, origin)
        return TableCorrection(
            df, df.limit(0).withColumn(ACTION_COLUMN, F.lit(None).cast("string"))
        )


def summarize_corrections(corrections: Mapping[str, TableCorrection]) -> DataFrame:
    """Summarize row counts and changes per table and person present before or after correction."""
    table_summaries = (
        summarize_changes_by_person(*correction).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, correction in sorted(corrections.items())
    )
    return append(*table_summaries)


def person_bucket() -> Column:
    """Return the hash bucket of a row's ``uid``."""
    return F.pmod(F.xxhash64("uid"), F.lit(N_BUCKETS))


def compute_bucket_digests(facts_df: DataFrame) -> DataFrame:
    """Compute an order-independent digest per ``bucket`` by summing its 64-bit row hashes.

    ``xxhash64`` skips nulls, so a null indicator for each column is hashed as well.
    """
    row_hash = F.xxhash64(*facts_df.columns, *map(F.isnull, facts_df.columns))
    digest = F.sum(row_hash.cast("decimal(28)")).alias("digest")
    return facts_df.groupBy(person_bucket().alias("bucket")).agg(digest)


def in_buckets(rows: DataFrame, buckets: DataFrame | None) -> DataFrame:
    """Filter to people in ``buckets`` without a shuffle. Return all rows if it is None."""
    if buckets is None:
        return rows
    return rows.join(
        F.broadcast(buckets), person_bucket() == F.col("bucket"), "left_semi"
    )
