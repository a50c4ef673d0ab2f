"""Sketch-based aggregations for very large tables, with a small, fixed shuffle size per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.skew import count_copies
from cohortkit.sources.scratch import materialize

# Sketches with 2^14 entries have a standard error below 1% and are exact for small sets.
SKETCH_BITS = 14
# Merge in two stages: a table-wide set has one sketch per input split, too many for one task.
MERGE_GROUPS = 256

# Hash buckets per possible frequent item, enough that few rare items collide with a frequent one.
BUCKETS_PER_FREQUENT_ITEM = 64


def approx_distinct_with_totals(
    df: DataFrame, key_col: str, subgroup_col: str, item_col: str
) -> DataFrame:
    """Return ``n_rows`` and approximate ``n_distinct`` per key and subgroup, plus totals per key.

    Total rows have a null subgroup. They merge the subgroups' HyperLogLog sketches, so the input
    is scanned only once.
    """
    sketches_df = df.groupBy(key_col, subgroup_col).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(item_col, SKETCH_BITS).alias("sketch"),
    )
    return (
        sketches_df.withColumn(
            subgroup_col, F.explode(F.array(subgroup_col, F.lit(None)))
        )
        .groupBy(key_col, subgroup_col)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def estimate_set_overlaps(
    members_df: DataFrame, set_col: str, item_col: str
) -> DataFrame:
    """Estimate the sizes and intersection of each pair of sets, using one theta sketch per set.

    Returns ``<set_col>_a``, ``<set_col>_b``, ``approx_a``, ``approx_b`` and ``approx_both``, with
    each pair's names in ascending order. Intended for a small number of sets, such as the sources
    of a database. Individual members are never joined.
    """
    sketches_df = materialize(
        members_df.groupBy(set_col, F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.theta_sketch_agg(item_col, SKETCH_BITS).alias("sketch"))
        .groupBy(set_col)
        .agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    col_a, col_b = f"{set_col}_a", f"{set_col}_b"
    pairs_df = (
        sketches_df.agg(F.sort_array(F.collect_list(set_col)).alias("names"))
        .select("names", F.posexplode("names").alias("n", col_a))
        .select(
            col_a,
            F.explode(F.slice("names", F.col("n") + 2, F.size("names"))).alias(col_b),
        )
    )
    return (
        pairs_df.join(sketches_df.toDF(col_a, "set_a"), col_a)
        .join(sketches_df.toDF(col_b, "set_b"), col_b)
        .select(
            col_a,
            col_b,
            F.theta_sketch_estimate("set_a").alias("approx_a"),
            F.theta_sketch_estimate("set_b").alias("approx_b"),
            F.theta_sketch_estimate(F.theta_intersection("set_a", "set_b")).alias(
                "approx_both"
            ),
        )
    )


def find_frequent_items(
    df: DataFrame, group_col: str, item_col: str, inverse_support: int
) -> DataFrame:
    """Find items in at least ``1 / inverse_support`` of a group's rows, with ``n`` and ``n_total``.

    The first pass counts rows per hash bucket, giving an upper bound on each item's count. At most
    ``inverse_support`` buckets per group can reach the threshold, and the second pass counts only
    the items in those buckets, so the long tail of rare items is never shuffled. The frequent
    buckets are broadcast, so the groups must come from a small, fixed list.
    """
    bucket = F.pmod(
        F.xxhash64(item_col), F.lit(inverse_support * BUCKETS_PER_FREQUENT_ITEM)
    )
    bucketed_df = df.select(group_col, item_col, bucket.alias("bucket"))
    is_frequent = F.col("n_copies") * inverse_support >= F.col("n_total")
    frequent_buckets_df = (
        count_copies(bucketed_df.drop(item_col))
        .withColumn("n_total", F.sum("n_copies").over(Window.partitionBy(group_col)))
        .filter(is_frequent)
        .drop("n_copies")
    )
    candidates_df = bucketed_df.join(
        F.broadcast(frequent_buckets_df), [group_col, "bucket"]
    )
    return (
        count_copies(candidates_df)
        .filter(is_frequent)
        .select(group_col, item_col, F.col("n_copies").alias("n"), "n_total")
    )
