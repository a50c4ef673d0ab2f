"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.arrays import Batches
from cohortkit.operators.skew import estimate_size_bytes, salted_join
from cohortkit.sources.files import FileSystem
from cohortkit.sources.scratch import materialize, new_scratch_path

MIN_SPLIT_BYTES = 4 << 20
# Shuffle partitions are sized for texts, which are at least this many times larger than their IDs.
TEXT_PER_ID_BYTE = 32
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the input is too small for Spark to split across all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < n_cores
        and estimate_size_bytes(df) < n_cores * MIN_SPLIT_BYTES
    ):
        return df.repartition(n_cores, key)
    return df


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by ``doc_id``, keeping the row whose text sorts first.

    Ties are broken by a hash of the whole row, so task retries select the same row. Duplicates
    are detected from the IDs alone, and only the affected rows are aggregated.
    """
    non_null_df = docs.filter(F.isnotnull("doc_id"))
    duplicate_ids = store_ids(
        non_null_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return non_null_df
    # Temporarily rename the other columns to avoid collisions with the join's internal columns.
    aliases = [
        x if x in ("doc_id", "text") else f"other_{i}"
        for i, x in enumerate(docs.columns)
    ]
    aliased_df = non_null_df.toDF(*aliases)
    sort_key = F.struct(
        F.coalesce("text", F.lit("")), F.xxhash64(F.to_json(F.struct(*aliases)))
    )
    deduplicated_df = (
        salted_join(aliased_df, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(
            *(
                F.min_by(name, sort_key).alias(name)
                for name in aliases
                if name != "doc_id"
            )
        )
    )
    unique_df = salted_join(aliased_df, duplicate_ids, ["doc_id"], "left_anti")
    return unique_df.unionByName(deduplicated_df).select(*aliases).toDF(*docs.columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a nested lambda uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys with an explicit count, so AQE does not coalesce compute-heavy work."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    """Group by ``shard`` with one task per shard; hash partitioning would give some tasks several."""
    sharded_df = df.withColumn("shard", F.col("shard").cast("int"))
    return sharded_df.repartitionById(n_shards, "shard").groupBy("shard")


def estimate_shard_count(
    rows: DataFrame, n_bytes: Column, bytes_per_shard: int, per_partition: int = 4
) -> int:
    """Return the shard count for a target size, at least ``per_partition`` per shuffle partition."""
    total_bytes = rows.agg(F.sum(n_bytes)).first()[0] or 0
    return max(
        per_partition * get_shuffle_partitions(rows), total_bytes // bytes_per_shard
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage and delete its shuffle files immediately."""
    with _eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, compression="zstd")


def store_ids(rows: DataFrame) -> DataFrame:
    """Coalesce and :func:`store` a narrow table with a few numeric columns per document.

    With one file per shuffle partition, Parquet footers would dominate and inflate the planner's
    size estimate.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return store(
        rows.coalesce(max(n_cores, get_shuffle_partitions(rows) // TEXT_PER_ID_BYTE))
    )


def materialize_bucketed(rows: DataFrame, *keys: str, **options: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``keys``, so joins on them do not shuffle it.

    Each task writes one file per bucket it has rows for, so tasks should span few buckets.
    """
    spark = rows.sparkSession
    table_name = f"cohortkit_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "buckets")
    FileSystem(spark, path).make_temporary_folder(path)
    writer = rows.write.bucketBy(get_shuffle_partitions(rows), *keys)
    with _eager_shuffle_cleanup(spark):
        writer.saveAsTable(table_name, "parquet", path=path, **options)
    bucketed_df = spark.table(table_name)
    # The plan has resolved the files and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def broadcasting(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size to the jobs within the block, and destroy it on exit."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy(blocking=True)


@contextmanager
def small_batches(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to about ``n_bytes`` for jobs within the block, to reduce memory use."""
    previous_value = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    spark.conf.set(ARROW_BATCH_BYTES_CONF, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, previous_value)


def sum_over_tasks(
    rows: DataFrame,
    summarise: Callable[[Batches], np.ndarray],
    zero: np.ndarray,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Sum per-task arrays shaped like ``zero``, using tree aggregation to limit fan-in.

    The last task applies ``finalize`` to the sum, and only that result is collected to the driver.
    """
    dtype = zero.dtype

    def serialize(array: np.ndarray) -> pa.RecordBatch:
        np.save(buffer := io.BytesIO(), array)
        return pa.record_batch({"total": [zstandard.compress(buffer.getbuffer(), 1)]})

    def compute_partial_sum(batches: Batches) -> Batches:
        yield serialize(summarise(batches).astype(dtype, copy=False))

    def merge_sums(postprocess: Callable, batches: Batches) -> Batches:
        if np.ndim(
            total := sum(
                _decompress_array(x.as_py())
                for batch in batches
                for x in batch["total"]
            )
        ):
            yield serialize(postprocess(total))

    sums_df = rows.mapInArrow(compute_partial_sum, "total binary")
    n_partitions = max(get_shuffle_partitions(rows), 2)
    while n_partitions > 1:
        n_partitions = max(1, n_partitions // 16)
        merge_fn = partial(merge_sums, finalize if n_partitions == 1 else np.asarray)
        sums_df = sums_df.repartition(n_partitions).mapInArrow(merge_fn, "total binary")
    results = sums_df.collect()
    return _decompress_array(results[0].total) if results else finalize(zero)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files eagerly instead of leaving them on executor disks until the next GC."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def _decompress_array(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(zstandard.decompress(data)))
