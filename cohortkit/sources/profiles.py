"""Collect counts and control totals as observed metrics during a write, avoiding a second scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType


def observe_profile(
    df: DataFrame, control_totals: bool = False
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a callable that returns its profile after the write.

    A profile holds ``n_rows``, plus ``n_null`` and ``control_total`` per column. A control total is
    the exact sum of an integer or decimal column as a string, or None if it has no non-null values.
    """
    observation, (aggregates, to_profile) = Observation(), _build_profile_aggregates(
        df, control_totals
    )
    return df.observe(observation, *aggregates), lambda: to_profile(observation.get)


def compute_profile(df: DataFrame) -> dict:
    """Profile a DataFrame, including control totals, without writing it. This triggers a scan."""
    aggregates, to_profile = _build_profile_aggregates(df, control_totals=True)
    return to_profile(df.agg(*aggregates).first().asDict())


def _build_profile_aggregates(
    df: DataFrame, control_totals: bool
) -> tuple[list[Column], Callable]:
    totals: dict[str, Column] = {}
    for field in df.schema if control_totals else ():
        if isinstance(field.dataType, IntegralType | DecimalType):
            max_precision_type = DecimalType(38, getattr(field.dataType, "scale", 0))
            totals[field.name] = F.sum(df[field.name].cast(max_precision_type)).cast(
                "string"
            )
    aggregates = [
        F.count("*").alias("n_rows"),
        F.expr(
            f"array({', '.join(f'count(`{name}`)' for name in df.columns)}) AS n_values"
        ),
        F.array(*totals.values()).alias("totals"),
    ]

    def to_profile(metrics: Mapping) -> dict:
        return {
            "n_rows": metrics["n_rows"],
            "n_null": {
                name: metrics["n_rows"] - n
                for name, n in zip(df.columns, metrics["n_values"])
            },
            "control_total": dict(zip(totals, metrics["totals"])),
        }

    return aggregates, to_profile
