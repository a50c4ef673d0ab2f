"""Detect malformed conversations and repair them with minimum-cost edits.

Each row is encoded as a symbol for its role and defect. Tasks compress the segments' symbol
sequences with shared grammars and convert them to transfer matrices. Only these summaries, a few
bytes per row, are shuffled by conversation; the text stays partitioned by segment.
"""

from __future__ import annotations

from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.functions.flags import literal_map
from cohortkit.llm import edit_matrices
from cohortkit.llm.arrays import Batches, slice_batches
from cohortkit.llm.chat_turns import (
    SEGMENT_COLUMNS,
    collect_ordered,
    assign_turn_positions,
)
from cohortkit.llm.edit_matrices import (
    BLANK,
    DUPLICATE,
    OTHER_ROLE,
    ROLE_SYMBOLS,
    EditCosts,
)
from cohortkit.llm.frames import store

BATCH_BYTES = 1 << 20
CONVERSATIONS_PER_SLICE = 512
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
ROLES = {"u": "user", "a": "assistant"}
EDIT_TYPES = {"K": "keep", "U": "rerole", "A": "rerole", "u": "insert", "a": "insert"}
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

MATRIX_ENTRY_TYPE = pa.struct(
    {"start": pa.int8(), "end": pa.int8(), "cost": pa.int64(), "audit": pa.string()}
)
TRANSFER_FIELD = pa.field("transfer", pa.list_(MATRIX_ENTRY_TYPE))
OUTCOMES_TYPE = pa.struct({"segment": pa.int64(), "outcomes": pa.list_(pa.string())})
PLAN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(COUNT_COLUMNS[1:], pa.int64()),
        "audit": pa.string(),
        "plan": pa.list_(OUTCOMES_TYPE),
    }
)


class RepairResult(NamedTuple):
    """A ``report`` with one row per conversation, and the repaired ``turns``."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair ``conv_id, turn, role, text`` rows so that the role initials match ``(s?(ua)+)?``.

    Each row is classified by the first defect that applies: ``blank``, ``duplicate`` (same role and
    text as an earlier row), or ``truncated`` (ends mid-sentence). Blank and duplicate rows are
    always deleted. The report counts these defects, the ``gaps`` in turn numbers and the
    ``illegal`` role transitions. It also has the minimum ``cost`` and an ``audit`` of the edits in
    order: Delete, Insert an empty turn, Keep or Rerole. Cost ties are broken by the audit that
    sorts first. Each repaired turn records its ``edit`` and original ``turn``; sort by ``segment``
    and ``position`` for conversation order. The turns are partitioned by :data:`SEGMENT_COLUMNS`,
    so grouping by those columns does not shuffle the text.

    Null turn numbers sort first, and ties are broken by role and text, so a repeated row counts as
    a duplicate. Null text is treated as blank and a null role as empty, and rows with a null id
    form one conversation. Long texts are processed in full. Empty input produces two empty
    DataFrames.
    """
    rows = assign_turn_positions(turns, F.coalesce("text", F.lit("")))
    plans = store(
        _build_repair_plans(
            _with_transfer_matrix(_build_symbol_sequences(rows), costs), costs
        )
    )
    return RepairResult(
        plans.select("conversation.conv_id", *COUNT_COLUMNS, "audit"),
        _apply_repair_plans(rows, plans),
    )


def _build_symbol_sequences(rows: DataFrame) -> DataFrame:
    """Aggregate each segment's ``symbols``, role ``initials`` and turn number statistics.

    Duplicates are not marked yet: they are the rows whose ``place`` is not in ``originals``.
    """
    last_char = F.right(F.rtrim("content", F.lit(WHITESPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*ROLE_SYMBOLS), initial).otherwise(OTHER_ROLE)
    symbol = F.when(last_char == "", BLANK).when(
        last_char.isin(*SENTENCE_TERMINATORS), initial
    )
    symbol = symbol.otherwise(F.upper(initial))
    segments = rows.groupBy(SEGMENT_COLUMNS).agg(
        F.array_join(collect_ordered(symbol, "place"), "").alias("symbols"),
        F.array_join(collect_ordered(initial, "place"), "").alias("initials"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).alias("n_numbers"),
    )
    # Finding first occurrences with min() lets partial aggregation collapse duplicates early.
    first_occurrences = (
        rows.groupBy("conversation", "role", F.unhex(F.sha2("content", 256)))
        .agg(F.min(F.struct("segment", "place")).alias("first"))
        .groupBy("conversation", "first.segment")
        .agg(F.collect_list("first.place").alias("originals"))
    )
    return segments.join(first_occurrences, SEGMENT_COLUMNS, "left")


def _with_transfer_matrix(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Mark duplicates in each segment's symbols and add its ``transfer`` matrix."""

    def mark_duplicates(symbols: str, originals: list[int] | None) -> str:
        first_positions = set(originals or ())
        indexed = enumerate(symbols, start=1)
        return "".join(
            symbol if pos in first_positions or symbol == BLANK else DUPLICATE
            for pos, symbol in indexed
        )

    def serialize_matrix(matrix: edit_matrices.Matrix) -> list[tuple]:
        return [
            (*states, cost, edit_matrices.rope_to_string(rope))
            for states, (cost, rope) in matrix.items()
        ]

    def compute_matrices(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES, "symbols"):
            sequences = pa.array(
                map(mark_duplicates, *batch.select(input_columns).to_pydict().values())
            )
            encoded = sequences.dictionary_encode()
            distinct = encoded.dictionary.to_pylist()
            matrices = edit_matrices.compute_transfer_matrices(distinct, costs)
            serialized = pa.array(
                [serialize_matrix(matrices[symbols]) for symbols in distinct],
                TRANSFER_FIELD.type,
            )
            output_batch = batch.drop_columns(input_columns).append_column(
                "symbols", sequences
            )
            yield output_batch.append_column(
                TRANSFER_FIELD, serialized.take(encoded.indices)
            )

    input_columns = ["symbols", "originals"]
    added_fields = pa.schema([("symbols", pa.string()), TRANSFER_FIELD])
    return segments.mapInArrow(
        compute_matrices, _extend_schema(segments.drop(*input_columns), added_fields)
    )


def _build_repair_plans(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each conversation's defect counts, audit and ``plan`` of per-row edits."""
    summary = F.struct("segment", "symbols", "initials", "transfer")
    gaps = (
        F.try_subtract(F.max("last_turn"), F.min("first_turn")) - F.sum("n_numbers") + 1
    )
    conversations = segments.groupBy("conversation").agg(
        F.when(F.sum("n_numbers") == 0, 0).otherwise(gaps).alias("gaps"),
        collect_ordered(summary, "segment").alias("parts"),
    )

    def compute_plans(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), CONVERSATIONS_PER_SLICE):
                batch_slice = batch.slice(start, CONVERSATIONS_PER_SLICE)
                plans = [
                    _plan_conversation_repair(parts, costs)
                    for parts in batch_slice["parts"].to_pylist()
                ]
                columns = [
                    *batch_slice.columns[:2],
                    *pa.RecordBatch.from_pylist(plans, PLAN_SCHEMA).columns,
                ]
                yield pa.record_batch(
                    columns, [*batch_slice.schema.names[:2], *PLAN_SCHEMA.names]
                )

    return conversations.mapInArrow(
        compute_plans, _extend_schema(conversations.drop("parts"), PLAN_SCHEMA)
    )


def _plan_conversation_repair(parts: list[dict], costs: EditCosts) -> dict:
    symbols, initials = (
        "".join(part[name] for part in parts) for name in ("symbols", "initials")
    )
    matrices = (
        {
            (entry["start"], entry["end"]): (entry["cost"], entry["audit"])
            for entry in part["transfer"]
        }
        for part in parts
    )
    cost, audit = edit_matrices.find_min_cost_repair(matrices, costs)
    outcomes = iter(edit_matrices.replay_edits(symbols, audit))
    return {
        "blank": symbols.count(BLANK),
        "duplicate": symbols.count(DUPLICATE),
        "truncated": sum(map(str.isupper, symbols)),
        "illegal": sum(
            pair not in VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
        ),
        "cost": cost,
        "audit": audit,
        "plan": [
            (part["segment"], list(islice(outcomes, len(part["symbols"]))))
            for part in parts
        ],
    }


def _apply_repair_plans(rows: DataFrame, plans: DataFrame) -> DataFrame:
    edit_codes = F.regexp_extract_all(
        F.element_at("outcomes", F.col("place")), F.lit("."), 0
    )
    edit = literal_map(EDIT_TYPES)[F.col("letter")]
    new_role = literal_map(ROLES)[F.lower("letter")]
    return (
        rows.join(plans.select("conversation", F.inline("plan")), SEGMENT_COLUMNS)
        .select(*rows.columns, F.posexplode(edit_codes).alias("step", "letter"))
        .select(
            "conversation.conv_id",
            *SEGMENT_COLUMNS,
            F.struct("place", "step").alias("position"),
            F.when(edit != "insert", F.col("turn")).alias("turn"),
            F.coalesce(new_role, "role").alias("role"),
            F.when(edit == "insert", "").otherwise(F.col("content")).alias("text"),
            edit.alias("edit"),
        )
    )


def _extend_schema(df: DataFrame, extra_fields: pa.Schema) -> StructType:
    return StructType([*df.schema, *from_arrow_schema(extra_fields)])
