"""SparkSession factory with default configuration tuned for cohortkit jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # The UI is disabled, so skip rendering the full query plan at every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A skewed join key costs more than the extra shuffle that splitting its partition can cause.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs produce the same results with any other session."""
    builder = SparkSession.builder.appName("cohortkit").config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
