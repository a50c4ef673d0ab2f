"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.files import FileSystem

# Maps each DataFrame returned by `materialize` to the directory this process created for it.
_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/cohortkit-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to temporary Parquet, kept until the application ends, and read it back.

    Like ``checkpoint()``, this truncates the lineage. Parquet also gives the planner accurate size
    statistics, so iterative jobs switch to broadcast joins as soon as one side is small enough.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    FileSystem(rows.sparkSession, path).make_temporary_folder(path)
    rows.write.mode("append").parquet(path, compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_DIRS[materialized_df] = path
    return materialized_df


def free_materialized(rows: DataFrame) -> None:
    """Delete a :func:`materialize` result that won't be read again. No-op for other DataFrames."""
    if path := _MATERIALIZED_DIRS.pop(rows, None):
        FileSystem(rows.sparkSession, path).remove_temporary_folder(path)
