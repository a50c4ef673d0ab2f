"""Poisson bootstrap that computes all replicates in one pass, without materializing resamples.

Each row gets a Poisson(1) weight in each replicate. The weights depend only on a hash of the row's
ID and the seed, so they are independent of row order and partitioning. The bootstrap is also
balanced: the hash selects a permutation of the distribution's quantiles, so an outlier receives
large weights at exactly the expected frequency and does not destabilise the percentiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from math import factorial, gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

N_REPLICATES = 2003
WEIGHTS_PER_BLOCK = 1 << 19


def compute_replicate_sums(
    df: DataFrame,
    unit_col: str,
    strata: Sequence[str],
    values: Mapping[str, Column],
    seed: int,
    n_replicates: int = N_REPLICATES,
) -> DataFrame:
    """Compute the weighted sum of each value, grouped by ``strata`` and ``replicate``.

    Nulls count as 0. Replicate 0 is the original, unweighted data. Rows with the same ``unit_col``
    value have the same weights in all strata. Integer sums are exact below 2^53.

    Rows are range-partitioned, so large strata are split across tasks and each task emits sums for
    only a few strata. Range partitioning scans the input twice.
    """
    keys, value_cols = list(strata), list(values)
    hashed = df.select(
        *keys,
        *(
            F.zeroifnull(value.cast("double")).alias(name)
            for name, value in values.items()
        ),
        F.xxhash64(F.lit(seed).cast("long"), unit_col).alias("draw"),
    )
    block_size = max(1, WEIGHTS_PER_BLOCK // n_replicates)

    def sum_by_stratum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sum_block(block: pa.RecordBatch) -> np.ndarray:
            stride_idx, offset = np.divmod(block["draw"].to_numpy(), n_replicates)
            value_matrix = np.array([block[name].to_numpy() for name in value_cols])
            weights = weight_table[stride_idx % len(weight_table), offset].astype(float)
            return np.column_stack([value_matrix.sum(axis=1), value_matrix @ weights])

        weight_table = _build_poisson_weight_table(n_replicates)
        replicate_ids = np.arange(n_replicates + 1, dtype=np.int32)
        for batch in batches:
            row_keys = batch.select(keys).to_pylist()
            stratum_starts = [
                i for i in range(len(batch)) if i == 0 or row_keys[i] != row_keys[i - 1]
            ]
            for start, end in pairwise([*stratum_starts, len(batch)]):
                blocks = (
                    batch[i:end][:block_size] for i in range(start, end, block_size)
                )
                key_arrays = (
                    pa.repeat(batch[key][start], len(replicate_ids)) for key in keys
                )
                columns = [*key_arrays, *sum(map(sum_block, blocks)), replicate_ids]
                yield pa.record_batch(columns, [*keys, *value_cols, "replicate"])

    schema = StructType(list(hashed.drop("draw").schema)).add("replicate", "integer")
    return (
        hashed.repartitionByRange(*keys, "draw")
        .sortWithinPartitions(*keys, "draw")
        .mapInArrow(sum_by_stratum, schema)
        .groupBy(*keys, "replicate")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )


def compute_percentile_intervals(
    replicates: DataFrame, group_cols: Sequence[str], coverage: float = 0.95
) -> DataFrame:
    """Compute the point estimate and percentile confidence interval for each group.

    Expects ``replicate``, ``value`` and ``size`` columns. ``n_people`` and ``estimate`` come from
    replicate 0; ``ci_low`` and ``ci_high`` come from the other replicates with a non-null value.
    """
    is_original = F.col("replicate") == 0
    tail_prob = (1 - coverage) / 2
    bounds = F.percentile(
        F.when(~is_original, F.col("value")), [tail_prob, 1 - tail_prob]
    )
    return replicates.groupBy(*group_cols).agg(
        F.max(F.when(is_original, F.col("size"))).cast("long").alias("n_people"),
        F.max(F.when(is_original, F.col("value"))).alias("estimate"),
        bounds[0].alias("ci_low"),
        bounds[1].alias("ci_high"),
    )


def _build_poisson_weight_table(n: int) -> np.ndarray:
    """Build permutations of ``n`` Poisson(1) quantiles, indexed by stride and start offset."""
    cdf = np.cumsum([np.exp(-1) / factorial(k) for k in range(20)])
    quantiles = np.searchsorted(cdf, (np.arange(n) + 0.5) / n).astype(np.uint8)
    indices = np.arange(n)
    permutations = np.array(
        [quantiles[k * indices % n] for k in range(1, n + 1) if gcd(k, n) == 1]
    )
    return np.lib.stride_tricks.sliding_window_view(np.tile(permutations, 2), n, axis=1)
