"""Read and validate a release of the linked database, stored as one Parquet table per source."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortkit.sources.files import FileSystem
from cohortkit.sources.schemas import SCHEMAS


class ReleaseError(ValueError):
    """Raised when a release is missing a table or column, or a column has the wrong type."""


@dataclass(frozen=True)
class Release:
    """Source tables by name, read with their declared schemas: ``release["payroll"]``.

    ``release_id`` identifies the release; if it is unset, the location is used.
    """

    spark: SparkSession
    location: str
    release_id: str | None = None
    received_until: datetime | None = None
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict, repr=False)
    _tables: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.substitutes:
            return self.substitutes[name]
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        return f"{self.location}/{name}.parquet"

    def received_before(self, cutoff: datetime) -> Release:
        """Return the release as of ``cutoff``. Tables without ``received_at`` are not filtered."""
        return replace(self, received_until=cutoff)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Release:
        """Return a copy of the release with the given tables overridden."""
        return replace(self, substitutes={**self.substitutes, **tables})

    def check(self, unused_columns: Collection[str] = ()) -> None:
        """Validate all table schemas, raising a :class:`ReleaseError` that lists every mismatch."""
        errors = [
            error for name in SCHEMAS for error in self._problems(name, unused_columns)
        ]
        if errors:
            raise ReleaseError(
                f"release {self.location} is unusable: {'; '.join(errors)}"
            )

    def stamp(self, input_tables: Collection[str], *parameters: object) -> str:
        """Return a fingerprint of the release, the input tables' current files and parameters."""
        fs = FileSystem(self.spark, str(self.location))
        hash_inputs = [
            self.release_id or fs.canonical(str(self.location)),
            self.received_until,
        ]
        for name in sorted(set(input_tables)):
            hash_inputs += fs.versions(self.path(name))
            if name in self.substitutes:
                hash_inputs += sorted(self.substitutes[name].inputFiles())
        return hashlib.sha256(repr((hash_inputs, parameters)).encode()).hexdigest()

    def _read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if self.received_until and "received_at" in df.columns:
            df = df.filter(F.col("received_at") < self.received_until)
        return df

    def _problems(self, name: str, unused_columns: Collection[str]) -> list[str]:
        try:
            actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        except AnalysisException as error:
            return [f"table {name} cannot be read ({error.getCondition()})"]
        expected_types = {
            c.name: c.dataType.simpleString() for c in StructType.fromDDL(SCHEMAS[name])
        }
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
            for column, dtype in expected_types.items()
            if actual_types.get(column) != dtype and column not in unused_columns
        ]
