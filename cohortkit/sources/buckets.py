"""Read and write Parquet bucketed by a key, so joins and aggregations on it avoid a shuffle.

Spark tracks bucketing only in its catalog. Each directory is registered as an external table just
long enough to write it or plan its scan. Dropping the table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(df: DataFrame, path: str, bucket_key: str, n_buckets: int) -> None:
    """Write to a new directory. Input partitioned to match yields one sorted file per bucket."""
    with _temporary_table(df.sparkSession) as table_name:
        df.write.bucketBy(n_buckets, bucket_key).sortBy(bucket_key).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, bucket_key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by :func:`write_bucketed` with the same key and bucket count."""
    with _temporary_table(spark) as table_name:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{bucket_key}`) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"cohortkit_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
