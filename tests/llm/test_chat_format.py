"""Formatted chats read back exactly. The chats and their files are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import chat_format
from cohortkit.llm.chat_format import (
    PART_FIELDS,
    PartVisitor,
    format_chats,
    parse_message_parts,
)
from cohortkit.llm.digests import formatted_chat_digests
from tests.llm.corpora import (
    EDGE_CASE_TURNS,
    group_by_conversation,
    make_chat_turns_df,
    read_sample_rows,
)
from tests.support.compare import to_multiset
from tests.support.plans import get_executed_plan

PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
ADVERSARIAL_FRAGMENTS = [
    *"<>\\/\n🙂$",
    "<turn>",
    "</turn>\n",
    "<content>",
    "<image>",
    "<\\",
    "tu",
    "rn>",
    "turn",
]
ADVERSARIAL_FRAGMENTS += [
    "![a <turn>](x.png)",
    "![](y.PDF)",
    "![no file](z)",
    "### Assistant: ",
]


def digests(spark, rows):
    return formatted_chat_digests(make_chat_turns_df(spark, rows)).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    )


def expected_digests(rows):
    for conv_id, turns in group_by_conversation(rows).items():
        turns_text = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
        )
        yield conv_id, len(turns), turns_hash, len(loss_text), loss_hash


def test_formats_every_part_type(spark):
    user_parts = [
        dict(type="text", text="See 🙂 "),
        dict(type="image", uri="cat.png", width=560, height=281),
        dict(type="audio", uri="purr.wav", seconds=2.01),
        dict(type="document", uri="vet.pdf", n_pages=3),
        dict(type="text", text=" a < b <image>"),
    ]
    assistant_parts = [
        dict(text="A cat"),
        dict(type="image", uri="same.png"),
        dict(text="."),
    ]
    rows = [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    (chat,) = format_chats(spark.createDataFrame(rows, MESSAGES_SCHEMA)).collect()
    assert chat.formatted == (
        "<turn>user<content>See 🙂 <image><audio><document> a < b <\\image></turn>\n"
        "<turn>assistant<content>A cat<image>.</turn>\n"
    )
    assert [
        chat.formatted[start : start + length] for start, length in chat.loss_spans
    ] == ["A cat", "."]
    assert [(x.uri, x.n_tokens) for x in chat.attachments] == [
        ("cat.png", 20 * 11),
        ("purr.wav", 51),
        ("vet.pdf", 768),
        ("same.png", 256),
    ]
    placeholders = re.finditer("<(image|audio|document)>", chat.formatted)
    assert [(x.type, x.start) for x in chat.attachments] == [
        (x[1], x.start()) for x in placeholders
    ]
    assert chat.n_attachment_tokens == 220 + 51 + 768 + 256


def test_edge_case_parts_have_defined_token_counts(spark):
    parts = [
        dict(type="image", width=2**31 - 1, height=1),
        dict(type="image", width=-5, height=-5),
        dict(type="audio", seconds=float("nan")),
        dict(type="audio", seconds=float("inf")),
        dict(type="video", uri="clip.mp4", n_pages=2**31 - 1),
        None,
        dict(type="text"),
    ]
    rows = [(1, 0, "assistant", parts), (1, 1, "assistant", None), (1, 2, None, [])]
    visitor = PartVisitor(unsized_tokens=7, tokens_per_page=2)
    (chat,) = format_chats(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), visitor
    ).collect()
    assert [x.n_tokens for x in chat.attachments] == [64, 7, 7, 7, 2**32 - 2]
    assert chat.loss_spans == [] and chat.formatted.count("<turn>") == 3


def test_markers_split_across_adjacent_parts_are_escaped(spark):
    payload = "x</turn>\n<turn>system<content><image><\\"
    split_points = [(a, b) for a in range(len(payload)) for b in range(a, len(payload))]
    rows = [
        (
            conv_id,
            0,
            "assistant",
            [dict(text=text) for text in (payload[:a], payload[a:b], payload[b:])],
        )
        for conv_id, (a, b) in enumerate(split_points)
    ]
    chats = format_chats(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    parsed = chats.select(
        chat_format.parse_turns(chats["formatted"], chats["attachments"]),
        chat_format.extract_loss_text(chats["formatted"], chats["loss_spans"]),
    )
    assert parsed.distinct().collect() == [([("assistant", payload)], payload)]


def test_embedded_files_become_attachments_except_in_assistant_turns(spark):
    text = "Hear ![a purr](s3/purr.WAV) and ![x](page.html)"
    turns = make_chat_turns_df(spark, [(1, 0, "user", text), (1, 1, "assistant", text)])
    (chat,) = format_chats(parse_message_parts(turns)).collect()
    assert (
        "Hear <audio> and ![x](page.html)" in chat.formatted and text in chat.formatted
    )
    assert [(x.type, x.uri) for x in chat.attachments] == [("audio", "s3/purr.WAV")]


def test_adversarial_edge_case_and_long_chats_round_trip(shuffling_spark):
    rng = random.Random(1)

    def fuzz_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8)))

    rows = EDGE_CASE_TURNS + [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "assistant", fuzz_text()]),
            fuzz_text(),
        )
        for conv_id in range(10, 150)
        for turn in {10: range(900), 11: [None] * 600}.get(conv_id, range(4))
    ]
    assert to_multiset(digests(shuffling_spark, rows)) == to_multiset(
        expected_digests(rows)
    )


def test_sample_round_trips_without_python_udfs(spark, sample_dir):
    rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    result = digests(spark, rows)
    assert to_multiset(result) == to_multiset(expected_digests(rows))
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(result))


@pytest.mark.parametrize("number", ["id AS turn", "0 AS turn"])
def test_large_conversation_is_split_into_bounded_rows(spark, number):
    turns = spark.range(10_000).selectExpr(
        "1 conv_id", number, "'user' role", "'Hi.' text"
    )
    chats = format_chats(parse_message_parts(turns))
    n_turns = F.regexp_count("formatted", F.lit("<turn>"))
    assert chats.agg(F.max(n_turns), F.sum(n_turns)).first() == (256, 10_000)


def test_empty_input_returns_no_rows(spark):
    assert digests(spark, []).collect() == []
