"""Helpers for inspecting Spark execution plans and partition skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, it includes the initial and final AQE plans."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
