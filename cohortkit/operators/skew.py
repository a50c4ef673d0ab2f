"""Operators for skewed data, where a hot key or group of duplicate rows is too large for a task."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are counted by hash bucket, and only the largest buckets are salted. Replication grows the
# lookup side by about 1/16; adaptive query execution (AQE) can split any remaining skew.
N_KEY_BUCKETS = 262_144
N_HOT_BUCKETS = 64
N_SALTS = 256
# A stream's keys cannot be counted in advance, so all of them are salted, using fewer salts.
N_STREAM_SALTS = 32

COPIES_PER_CHUNK = 1024
ROWS_PER_TASK = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return the partition count needed to sort in bounded memory, or None if one per core will do.

    AQE sizes partitions by compressed bytes, so one partition can hold many millions of rows.
    The result is at least ``spark.sql.shuffle.partitions``, as a join would otherwise revert to it.
    """
    spark = df.sparkSession
    n_tasks = ceil(df.count() / ROWS_PER_TASK)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_by_keys(df: DataFrame, n_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions, or return ``df`` unchanged if unset."""
    return df.repartition(n_tasks, *keys) if n_tasks else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_count_col: str | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join an arbitrarily skewed ``df`` to a ``lookup_df`` that has few rows per join key.

    Rows with hot keys are salted, and the matching lookup rows are replicated for every salt; all
    other keys join as usual. AQE is not sufficient here, because it does not split a join that has
    an aggregation on the same key. Salting is skipped if ``lookup_df`` is small enough to
    broadcast. ``how`` must be ``inner`` or a left join type.

    Detecting hot keys scans ``df`` a second time, unless ``key_count_col`` names a column of
    ``lookup_df`` with the row count per key. Disable ``may_broadcast`` for highly compressed
    lookup tables, whose file size underestimates their size in memory.
    """
    if may_broadcast and is_broadcastable(lookup_df):
        return df.join(lookup_df, list(on), how)
    if df.isStreaming:
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.lit(list(range(N_STREAM_SALTS))))
        )
        salted_df = df.withColumn("_salt", _salt(df, N_STREAM_SALTS))
        return _join_on_salt(salted_df, replicated_df, on, how, may_broadcast)
    weights_df = (
        _bucket_join_keys(lookup_df, on, F.col(key_count_col))
        if key_count_col
        else _bucket_join_keys(df, on, 1)
    )
    return _salt_hot_keys_and_join(df, lookup_df, on, how, weights_df, may_broadcast)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, salting each hot key's larger side."""
    if is_broadcastable(right) or is_broadcastable(left):
        return left.join(right, list(on))
    weights_df = _bucket_join_keys(left, on, 1).union(_bucket_join_keys(right, on, -1))
    return _salt_hot_keys_and_join(left, right, on, "inner", weights_df)


def _bucket(on: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*on), F.lit(N_KEY_BUCKETS))


def _salt(df: DataFrame, n_salts: int) -> Column:
    """Hash the row and partition ID into a salt that spreads duplicates but is stable on retry."""
    hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), F.lit(n_salts))


def _bucket_join_keys(
    df: DataFrame, on: Sequence[str], weight: Column | int
) -> DataFrame:
    """Return each row's hash bucket and weight. Positive weights denote the join's left side."""
    return df.select(_bucket(on).alias("_bucket"), F.lit(weight).alias("_weight"))


def _salt_hot_keys_and_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    weights_df: DataFrame,
    may_broadcast: bool = True,
) -> DataFrame:
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            f"the keys {on} must have the same types on both sides to hash alike"
        )
    hot_buckets_df = (
        weights_df.groupBy("_bucket")
        .agg(
            F.sum(F.abs("_weight")).alias("n"),
            (F.sum("_weight") >= 0).alias("_left_is_larger"),
        )
        .orderBy(F.desc("n"), "_bucket")
        .limit(N_HOT_BUCKETS)
        .drop("n")
    )

    def add_salt(df: DataFrame, is_larger: Column) -> DataFrame:
        salts = (
            F.when(is_larger, F.array(_salt(df, N_SALTS)))
            .when(~is_larger, F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
            .otherwise(F.lit([0]))
        )
        flagged_df = df.join(
            F.broadcast(hot_buckets_df), _bucket(on) == F.col("_bucket"), "left"
        )
        return flagged_df.select(*df.columns, F.explode(salts).alias("_salt"))

    left_is_larger = F.col("_left_is_larger")
    left = add_salt(left, left_is_larger)
    right = add_salt(right, ~left_is_larger)
    return _join_on_salt(left, right, on, how, may_broadcast)


def _join_on_salt(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, may_broadcast: bool
) -> DataFrame:
    right = right if may_broadcast else right.hint("merge")
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def count_copies(df: DataFrame) -> DataFrame:
    """Return distinct rows with their count in ``n_copies``, pre-aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))


def repeat_rows(df: DataFrame, count_col: str = "n_copies") -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks.

    Each count is split into chunks no smaller than its square root, which keeps the arrays short.
    """
    count = F.col(count_col)
    chunk_size = F.greatest(F.ceil(F.sqrt(count)), F.lit(COPIES_PER_CHUNK))
    chunks_df = df.filter(count > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), count - 1, chunk_size))
    )
    rows_in_chunk = F.least(chunk_size, count - F.col("_first")).cast("int")
    return (
        chunks_df.repartition(*chunks_df.columns)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), rows_in_chunk)))
        .drop("_first", "_copy")
    )
