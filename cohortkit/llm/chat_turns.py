"""Partition chat turns into segments so that a conversation does not have to fit in one task.

A *segment* holds the rows of one conversation within a range of turn numbers. Most conversations
have a single segment, while very long ones are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.frames import store
from cohortkit.operators.skew import salted_join

TURNS_PER_SEGMENT_BITS = 8
UNNUMBERED_SEGMENT = -(1 << 63)
# ``conversation`` wraps the id in a struct to make the join key null-safe.
SEGMENT_COLUMNS = ["conversation", "segment"]


def segment_keys() -> list[Column]:
    """Derive the :data:`SEGMENT_COLUMNS` from ``conv_id`` and ``turn``."""
    segment_index = F.shiftright(F.col("turn").cast("long"), TURNS_PER_SEGMENT_BITS)
    return [
        F.struct("conv_id").alias("conversation"),
        F.coalesce(segment_index, F.lit(UNNUMBERED_SEGMENT)).alias("segment"),
    ]


def assign_turn_positions(
    turns: DataFrame, content: Column, *tiebreakers: Column
) -> DataFrame:
    """Number the rows within each segment.

    Returns :data:`SEGMENT_COLUMNS`, ``turn``, ``role``, ``content`` and the one-based row number
    ``place``. Rows are ordered by turn (nulls first), then by role, any ``tiebreakers``, and
    content. A null role becomes an empty string.
    """
    role = F.coalesce("role", F.lit("")).alias("role")
    keyed_df = turns.select(
        *segment_keys(), F.col("turn").cast("long"), role, content.alias("content")
    )
    window = Window.partitionBy(*SEGMENT_COLUMNS).orderBy(
        "turn", "role", *tiebreakers, "content"
    )
    return keyed_df.withColumn("place", F.row_number().over(window))


def collect_ordered(value: Column, *order_by: str) -> Column:
    """Aggregate a group's non-null values into an array sorted by the ``order_by`` columns."""
    entry = F.when(value.isNotNull(), F.struct(*order_by, value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]


def compute_conversation_digests(
    segments: DataFrame, turns: DataFrame, separators: Mapping[str, str]
) -> DataFrame:
    """Hash the text columns with SHA-256 and sum the others, per ``conversation`` in ``turns``.

    ``separators`` maps each text column to the separator placed between its segments. Partial
    digests cannot be merged, so the text of a conversation that may have been split is shuffled to
    a single task. All other conversations are hashed without shuffling their text.
    """
    long_conversations = store(
        turns.select(segment_keys())
        .groupBy("conversation")
        .agg(
            F.count("*").alias("n_rows"),
            (F.min("segment") < F.max("segment")).alias("is_cut"),
        )
        .filter(F.col("is_cut") | (F.col("n_rows") > 1 << TURNS_PER_SEGMENT_BITS))
        .drop("is_cut")
    )
    is_long = F.isnotnull("n_rows")
    count_columns = [
        name for name in segments.columns if name not in (*SEGMENT_COLUMNS, *separators)
    ]
    prehashed = {
        name: F.when(is_long, F.col(name)).otherwise(F.sha2(name, 256))
        for name in separators
    }

    def aggregate_digest(name: str) -> Column:
        combined = F.array_join(
            collect_ordered(F.col(name), "segment"), separators[name]
        )
        return (
            F.when(is_long, F.sha2(combined, 256))
            .otherwise(combined)
            .alias(f"{name}_sha256")
        )

    return (
        salted_join(segments, long_conversations, ["conversation"], "left", "n_rows")
        .withColumns(prehashed)
        .groupBy("conversation", "n_rows")
        .agg(
            *map(aggregate_digest, separators),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .drop("n_rows")
    )
