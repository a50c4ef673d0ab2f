"""Exact medians for arbitrarily large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.skew import salted_join
from cohortkit.sources.scratch import materialize

# Gives a relative bin width of about 0.1%.
BINS_PER_LOG_UNIT = 1024


def compute_exact_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null values in ``value_col`` per ``key_col``.

    For an even count, the two middle values are averaged. Spark's built-in median buffers all of a
    group's values in one task. To avoid that, a first pass builds a log-scale histogram, and a
    second ranks only the values in the one or two bins that contain the median.
    """
    value = F.col(value_col)
    bin_index = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    binned = df.filter(value.isNotNull()).select(
        key_col, value_col, bin_index.alias("bin")
    )
    key_window = Window.partitionBy(key_col)
    lower_rank = F.floor((F.col("total") + 1) / 2)
    upper_rank = F.floor(F.col("total") / 2) + 1
    median_bins = materialize(
        binned.groupBy(key_col, "bin")
        .agg(F.count("*").alias("n"))
        .withColumn("total", F.sum("n").over(key_window))
        .withColumn("below", F.sum("n").over(key_window.orderBy("bin")) - F.col("n"))
        .filter(_contains_rank(lower_rank) | _contains_rank(upper_rank))
    )
    bin_window = Window.partitionBy(key_col, "bin").orderBy(value_col)
    return (
        salted_join(binned, median_bins, [key_col, "bin"], "inner", "n")
        .groupBy(key_col, "bin", "total", "below", value_col)
        .agg(F.count("*").alias("n"))
        .withColumn("below", F.col("below") + F.sum("n").over(bin_window) - F.col("n"))
        .filter(_contains_rank(lower_rank) | _contains_rank(upper_rank))
        .groupBy(key_col)
        .agg(((F.min(value) + F.max(value)) / 2).cast("double").alias("median"))
    )


def _contains_rank(rank: Column) -> Column:
    """Check whether the 1-based ``rank`` falls in the row's range ``(below, below + n]``."""
    return (F.col("below") < rank) & (rank <= F.col("below") + F.col("n"))
