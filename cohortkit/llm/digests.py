"""Summarize operator outputs as counts and digests, to compare two runs without moving text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import chat_format
from cohortkit.llm.chat_turns import (
    SEGMENT_COLUMNS,
    compute_conversation_digests,
    collect_ordered,
)
from cohortkit.llm.conversation_repair import COUNT_COLUMNS, repair_conversations
from cohortkit.llm.periodic_runs import find_periodic_runs
from cohortkit.operators.reshape import make_struct


def formatted_chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text chats, parse them back, and hash the resulting turns and loss text."""
    chats = chat_format.format_chats(chat_format.parse_message_parts(turns))
    parsed_df = chats.select(
        _conversation_key(),
        F.struct("segment", "part").alias("segment"),
        chat_format.parse_turns(chats["formatted"], chats["attachments"]).alias(
            "turns"
        ),
        chat_format.extract_loss_text(chats["formatted"], chats["loss_spans"]).alias(
            "loss"
        ),
        F.length("formatted").alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"),
        "n_attachment_tokens",
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    size_columns = {"n_turns": F.size("turns"), "loss_chars": F.length("loss")}
    segments = parsed_df.withColumns({"turns": F.array_join(lines, ""), **size_columns})
    return compute_conversation_digests(
        segments, turns, {"turns": "", "loss": ""}
    ).select(
        "conversation.conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_attachments",
        "n_attachment_tokens",
    )


def repair_digests(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the repair report with a digest of the repaired ``role:text`` lines.

    The result has one row per distinct ``conv_id`` in ``expected``. A conversation with no turns is
    reported as needing no repair.
    """
    report, repaired = repair_conversations(turns)
    lines = collect_ordered(F.concat_ws(":", "role", "text"), "position")
    segments = repaired.groupBy(SEGMENT_COLUMNS).agg(
        F.array_join(lines, "\n").alias("repaired")
    )
    return (
        expected.select(_conversation_key())
        .distinct()
        .join(
            report.select(_conversation_key(), *COUNT_COLUMNS, "audit"),
            "conversation",
            "left",
        )
        .join(
            compute_conversation_digests(segments, turns, {"repaired": "\n"}),
            "conversation",
            "left",
        )
        .select(
            "conversation.conv_id",
            *(F.zeroifnull(name).alias(name) for name in COUNT_COLUMNS),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias(
                "repaired_sha256"
            ),
        )
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text."""

    def make_sort_key(run: Column) -> Column:
        return make_struct(
            shortness=-run.length, start=run.start, period=run.period, length=run.length
        )

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        )

    longest_run = F.array_min(F.transform("runs", make_sort_key))
    return (
        find_periodic_runs(docs)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.start",
            "longest.length",
            "longest.period",
            F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
                "runs_sha256"
            ),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def _conversation_key() -> Column:
    return F.struct("conv_id").alias("conversation")
