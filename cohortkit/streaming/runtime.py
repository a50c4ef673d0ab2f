"""Helpers for streaming delivered files and starting queries that write to project tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.schemas import SCHEMAS

# State never expires, so default to RocksDB to keep it on disk rather than on the heap, and to
# changelog checkpointing so each batch saves only its changes. Session settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_delivery_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the source table's declared schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(SCHEMAS[table]).parquet(path)


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context, so that reusing it does not re-read its files."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def start(
    writer: DataStreamWriter,
    area: ProjectArea,
    table: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 hour"``, or else with ``availableNow``."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    conf = area.spark.conf
    unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONFIG[key])
        return writer.option(
            "checkpointLocation", area.checkpoint_folder(table)
        ).start()
    finally:
        # The query copies the session config on start, so the defaults can safely be unset.
        for key in unset_keys:
            conf.unset(key)
