"""Versioned Parquet storage for a project's tables and views under one root directory.

Plain Parquet cannot be overwritten while it is being read, and an interrupted overwrite would
lose the table. Each write therefore goes to a new directory, ``<root>/<table>/table_version=<n>``,
and is committed only once its ``_table.json`` manifest exists. A version holds a full snapshot,
upserted rows, or a subset of partitions. Nothing is deleted here: :meth:`ProjectArea.superseded`
lists the directories that a retention policy may remove. View definitions are stored under
``<root>/_views``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.operators.changes import ACTION_COLUMN, DELETED
from cohortkit.operators.reshape import append
from cohortkit.sources.buckets import read_bucketed, write_bucketed
from cohortkit.sources.files import FileSystem
from cohortkit.sources.profiles import compute_profile, observe_profile
from cohortkit.sources.scratch import new_scratch_path

# An upsert triggers compaction when the table spans more than this many versions.
MAX_VERSIONS_PER_TABLE = 16

VIEWS_DIR = "_views"

LATEST_PER_KEY_SQL = f"""(
    SELECT * EXCEPT (table_version, newness, {ACTION_COLUMN})
    FROM (SELECT *, row_number() OVER (PARTITION BY {{key}} ORDER BY table_version DESC) AS newness
          FROM {{versions}})
    WHERE newness = 1 AND {ACTION_COLUMN} IS DISTINCT FROM '{DELETED}'
)"""


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table. Partitioning and bucketing are mutually exclusive.

    ``partition_by`` names an integer or date column; partitions can be read and overwritten
    individually. ``bucket_by`` names a key that can be joined on without a shuffle, even after
    upserts. ``n_buckets`` defaults to the number of shuffle partitions at the first write.
    """

    partition_by: str | None = None
    bucket_by: str | None = None
    n_buckets: int | None = None

    def __post_init__(self) -> None:
        if self.partition_by and self.bucket_by:
            raise ValueError("a table is either partitioned or bucketed")


@dataclass(frozen=True)
class _TableManifest:
    """Metadata for a table: a full snapshot plus any upserts by ``key``, or a set of partitions.

    ``partitions`` maps each partition directory name to the version that contains it.
    """

    schema: dict
    origin: str | None
    versions: list[int]
    key: list[str] = field(default_factory=list)
    basis: dict = field(default_factory=dict)
    layout: TableLayout = TableLayout()
    partitions: dict[str, int] = field(default_factory=dict)
    with_actions: list[int] = field(default_factory=list)
    profile: dict | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()


class ProjectArea:
    """Table store with atomic overwrites and upserts. Assumes one writer per table at a time.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``. View definitions are
    persisted with the tables and registered in the catalog ``database`` if one is given,
    otherwise as temporary views.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "area")
        self.database = database
        self._files = FileSystem(spark, self.root)

    def has(self, name: str, origin: str | None = None) -> bool:
        """Return whether the table is committed and its origin, if any, matches a given one."""
        manifest = self._note(name)
        return manifest is not None and (
            origin is None or manifest.origin in (None, origin)
        )

    def basis(self, name: str) -> dict:
        """Return the job metadata committed with a table, or ``{}`` if the table is missing."""
        manifest = self._note(name)
        return manifest.basis if manifest else {}

    def profile(self, name: str) -> dict:
        """Return the profile from :func:`observe_profile`, or recompute it after partial writes."""
        return self._required_note(name).profile or compute_profile(self.read(name))

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the result.

        ``among`` holds values of some key columns to filter on. The semi-join runs before upserts
        are resolved, which avoids shuffling the whole table.
        """
        if among is None:
            return self.read_part(name, lambda df: df)
        return self.read_part(
            name, lambda df: df.join(among, among.columns, "left_semi")
        )

    def read_part(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like :meth:`read`, but apply ``key_filter``, which may reference only key columns."""
        manifest = self._required_note(name)
        stored_df = self._scan(name, manifest)
        df = key_filter(stored_df).select(stored_df.columns)
        if manifest.key:
            dedup_sql = LATEST_PER_KEY_SQL.format(
                key=", ".join(manifest.key), versions="{versions}"
            )
            df = self.spark.sql(dedup_sql, versions=df)
        return df.select(manifest.columns.names)

    def write(
        self,
        name: str,
        df: DataFrame,
        origin: str | None = None,
        basis: dict | None = None,
        layout: TableLayout | None = None,
        control_totals: bool = False,
    ) -> DataFrame:
        """Overwrite a table and return it as stored. ``df`` may be derived from the same table.

        ``origin`` identifies the table's inputs, and ``basis`` holds metadata for later updates.
        Both are committed with the ``layout``, the data and its :meth:`profile`. An omitted
        ``origin``, ``basis`` or ``layout`` keeps its previous value.
        """
        previous = self._note(name) or _TableManifest({}, None, [])
        layout = layout or previous.layout
        if layout.bucket_by and not layout.n_buckets:
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            layout = replace(
                layout, n_buckets=previous.layout.n_buckets or shuffle_partitions
            )
        if layout.bucket_by:
            df = df.repartition(layout.n_buckets, layout.bucket_by)
        version = self._next_version(name)
        df, get_profile = observe_profile(df, control_totals)
        partitions = self._write_files(name, version, df, layout)
        manifest = _TableManifest(
            df.schema.jsonValue(),
            origin or previous.origin,
            [version],
            basis=basis or previous.basis,
            layout=layout,
            partitions=partitions,
            profile=get_profile(),
        )
        self._commit(name, version, manifest)
        return self.read(name)

    def write_audited(
        self, name: str, df: DataFrame, audit: Callable[[], dict]
    ) -> DataFrame:
        """Overwrite an unpartitioned, unbucketed table with control totals, auditing before commit.

        ``audit`` runs after the data is written and returns the ``basis`` metadata. If it raises,
        the previous version stays current.
        """
        version, (df, get_profile) = self._next_version(name), observe_profile(
            df, control_totals=True
        )
        self._write_files(name, version, df, TableLayout())
        manifest = _TableManifest(
            df.schema.jsonValue(), None, [version], basis=audit(), profile=get_profile()
        )
        self._commit(name, version, manifest)
        return self.read(name)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        values: Collection[int | date],
        origin: str | None = None,
    ) -> DataFrame:
        """Atomically overwrite the partitions in ``values`` from ``df`` and return them as stored.

        Other partitions are not written. A missing table is created, and a table with a different
        layout is rewritten in full once to partition it by ``partition_col``.
        """
        is_replaced = F.coalesce(F.col(partition_col).isin(*values), F.lit(False))
        df, layout, manifest = (
            df.filter(is_replaced),
            TableLayout(partition_by=partition_col),
            self._note(name),
        )
        if manifest is None or manifest.layout != layout:
            full_df = (
                self.read(name).filter(~is_replaced).unionByName(df) if manifest else df
            )
            return self.write(name, full_df, origin, layout=layout).filter(is_replaced)
        version = self._next_version(name)
        replaced_dirs = {f"{partition_col}={value}" for value in values}
        partitions = {
            part: v
            for part, v in manifest.partitions.items()
            if part not in replaced_dirs
        }
        conformed_df = df.select(manifest.columns.names).to(manifest.columns)
        partitions |= self._write_files(name, version, conformed_df, layout)
        versions = sorted({version, *partitions.values()})
        manifest = replace(
            manifest, versions=versions, partitions=partitions, profile=None
        )
        self._commit(name, version, replace(manifest, origin=origin or manifest.origin))
        return self.read(name).filter(is_replaced)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        origin: str | None = None,
        basis: dict | None = None,
    ) -> DataFrame:
        """Upsert ``df``, which must be unique by ``key``. Key comparison is null-safe.

        A row whose :data:`ACTION_COLUMN` is :data:`DELETED` deletes its key instead. Only the rows
        in ``df`` are written, and they are returned as stored.
        """
        manifest = self._required_note(name)
        if manifest.layout.partition_by:
            raise ValueError(f"{name} is partitioned; replace its partitions instead")
        version = self._next_version(name)
        schema = manifest.columns
        if ACTION_COLUMN in df.columns:
            schema = schema.add(ACTION_COLUMN, "string")
            manifest = replace(manifest, with_actions=[*manifest.with_actions, version])
        df = df.select(schema.names).to(schema)
        if manifest.layout.bucket_by:
            df = df.repartition(manifest.layout.n_buckets, manifest.layout.bucket_by)
        self._write_files(name, version, df, manifest.layout)
        manifest = replace(
            manifest,
            versions=[*manifest.versions, version],
            key=list(key),
            profile=None,
        )
        manifest = replace(
            manifest, origin=origin or manifest.origin, basis=basis or manifest.basis
        )
        self._commit(name, version, manifest)
        if len(manifest.versions) > MAX_VERSIONS_PER_TABLE:
            self.compact(name)
        return self.spark.read.schema(schema).parquet(self._folder(name, version))

    def confirm(self, name: str, origin: str) -> None:
        """Mark a table as up to date for a new ``origin`` without rewriting its data."""
        manifest = self._required_note(name)
        if manifest.origin != origin:
            self._commit(
                name, self._next_version(name), replace(manifest, origin=origin)
            )

    def compact(self, name: str) -> None:
        """Compact a table's upserts into one full snapshot, which is cheaper to read."""
        self.write(name, self.read(name))

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table. Not atomic: unlike other writes, it can leave partial output."""
        df.write.partitionBy(*partition_by).parquet(
            self.declare(name, df.schema), "append"
        )

    def declare(self, name: str, schema: StructType) -> str:
        """Create an empty table if none exists, and return the directory to append files to."""
        manifest = self._note(name)
        if manifest is None:
            manifest = _TableManifest(
                schema.jsonValue(), None, [self._next_version(name)]
            )
            self._commit(name, manifest.versions[0], manifest)
        return self._folder(name, manifest.versions[0])

    def publish(self, name: str, views: Mapping[str, str]) -> None:
        """Save and register views, given as SQL with ``{table}`` standing for the current table."""
        views_entry = f"{VIEWS_DIR}/{name}"
        existing_views = self.basis(views_entry)
        if existing_views != (merged_views := {**existing_views, **views}):
            self._commit(
                views_entry,
                self._next_version(views_entry),
                _TableManifest({}, None, [], basis=merged_views),
            )
        self.attach_views(name)

    def view(self, view_name: str) -> DataFrame:
        """Evaluate a view against the current snapshot of its table."""
        for table in self._files.names(f"{self.root}/{VIEWS_DIR}"):
            if query := self.basis(f"{VIEWS_DIR}/{table}").get(view_name):
                return self.spark.sql(query, table=self.read(table))
        raise LookupError(f"no view {view_name} in {self.root}")

    def attach_views(self, name: str | None = None) -> None:
        """Register all stored views, or those of one table, with Spark SQL."""
        for table in self._files.names(f"{self.root}/{VIEWS_DIR}"):
            if name in (None, table):
                self._attach(table, self.basis(f"{VIEWS_DIR}/{table}"))

    def export_folder(self, name: str) -> str:
        """Return a new directory path for user-facing exports, such as worklists or rejects."""
        return self._folder(name, self._next_version(name))

    def checkpoint_folder(self, name: str) -> str:
        """Return the checkpoint location of the streaming query that writes a table."""
        return f"{self.root}/_checkpoints/{name}"

    def superseded(self, name: str) -> list[str]:
        """List the version and partition directories that the table no longer references."""
        manifest = self._required_note(name)
        stale_paths = []
        for version in self._versions(name):
            version_dir = self._folder(name, version)
            if version in manifest.versions:
                partitions = self._partitions(name, version, manifest.layout)
                stale_paths += [
                    f"{version_dir}/{part}"
                    for part in partitions
                    if manifest.partitions.get(part) != version
                ]
            elif version < manifest.versions[-1]:
                stale_paths.append(version_dir)
        return stale_paths

    def _write_files(
        self, name: str, version: int, df: DataFrame, layout: TableLayout
    ) -> dict[str, int]:
        """Write a version's data files and return the partitions written."""
        version_dir = self._files.canonical(self._folder(name, version))
        if layout.bucket_by:
            write_bucketed(df, version_dir, layout.bucket_by, layout.n_buckets)
        else:
            df.write.parquet(version_dir, partitionBy=layout.partition_by)
        return self._partitions(name, version, layout)

    def _partitions(
        self, name: str, version: int, layout: TableLayout
    ) -> dict[str, int]:
        entries = (
            self._files.names(self._folder(name, version))
            if layout.partition_by
            else []
        )
        return {
            entry: version
            for entry in entries
            if entry.startswith(f"{layout.partition_by}=")
        }

    def _scan(self, name: str, note: _TableManifest) -> DataFrame:
        """Read all data files referenced by the manifest, without resolving upserts or deletes."""
        key = note.layout.bucket_by
        n_buckets = note.layout.n_buckets
        schema = note.columns.add(ACTION_COLUMN, "string") if note.key else note.columns

        def read_bucketed_version(version: int) -> DataFrame:
            version_dir = self._files.canonical(self._folder(name, version))
            df = read_bucketed(self.spark, version_dir, schema, key, n_buckets)
            return df.withColumn("table_version", F.lit(version)).withColumnRenamed(
                key, "_key"
            )

        if key:
            # Spark unions identically bucketed tables bucket by bucket, avoiding a shuffle. It
            # only detects the matching bucketing once a rename drops the key's table qualifier.
            return append(*map(read_bucketed_version, note.versions)).withColumnRenamed(
                "_key", key
            )
        paths = [
            f"{self._folder(name, version)}/{part}"
            for part, version in note.partitions.items()
        ]
        paths = paths or [self._folder(name, version) for version in note.versions]
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*paths)

    def _attach(self, name: str, views: Mapping[str, str]) -> None:
        if self.database:
            table_sql = self._as_sql(name)
            for view_name, query in views.items():
                definition = query.format(table=table_sql)
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {self.database}.{view_name} AS {definition}"
                )
        else:
            table_df = self.read(name)
            for view_name, query in views.items():
                self.spark.sql(query, table=table_df).createOrReplaceTempView(view_name)

    def _as_sql(self, name: str) -> str:
        manifest = self._required_note(name)
        if manifest.layout.partition_by:
            raise ValueError(
                f"{name} is partitioned, so its views cannot be named in a database"
            )
        scans = {
            version: f"parquet.`{self._folder(name, version)}`"
            for version in manifest.versions
        }
        if not manifest.key:
            return scans[manifest.versions[0]]
        union_sql = " UNION ALL ".join(
            f"SELECT *{'' if version in manifest.with_actions else f', string(NULL) AS {ACTION_COLUMN}'}, "
            f"{version} AS table_version FROM {scan}"
            for version, scan in scans.items()
        )
        return LATEST_PER_KEY_SQL.format(
            key=", ".join(manifest.key), versions=f"({union_sql})"
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/table_version={version}"

    def _versions(self, name: str) -> list[int]:
        entries = self._files.names(f"{self.root}/{name}")
        matches = (re.fullmatch(r"table_version=(\d+)", entry) for entry in entries)
        return sorted(int(match[1]) for match in matches if match)

    def _next_version(self, name: str) -> int:
        return max(self._versions(name), default=0) + 1

    def _note(self, name: str) -> _TableManifest | None:
        for version in reversed(self._versions(name)):
            path = f"{self._folder(name, version)}/_table.json"
            if self._files.exists(path):
                fields = json.loads(self._files.read_text(path))
                return _TableManifest(
                    **{**fields, "layout": TableLayout(**fields.get("layout", {}))}
                )
        return None

    def _required_note(self, name: str) -> _TableManifest:
        manifest = self._note(name)
        if manifest is None:
            raise LookupError(f"no table {name} in {self.root}")
        return manifest

    def _commit(self, name: str, version: int, note: _TableManifest) -> None:
        path = f"{self._folder(name, version)}/_table.json"
        self._files.write_text(path, json.dumps(asdict(note)))
        self.attach_views(name)
