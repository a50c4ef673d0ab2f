"""Conversation repair against a search through all edits. The chats are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256
from itertools import pairwise, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortkit.llm import edit_matrices
from cohortkit.llm.conversation_repair import repair_conversations
from cohortkit.llm.digests import repair_digests
from cohortkit.llm.edit_matrices import (
    SYMBOLS,
    EditCosts,
    find_min_cost_repair,
    compute_transfer_matrices,
)
from cohortkit.llm.re_pair import re_pair
from tests.llm.corpora import EDGE_CASE_TURNS, group_by_conversation, make_chat_turns_df
from tests.support.compare import to_multiset
from tests.support.plans import get_max_partition_fraction

SPEAKER_ROLES = ("user", "assistant")


def faults(rows):
    seen = set()
    for _, role, text in rows:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in seen
        seen.add((role, text))
        if not last_char or is_duplicate:
            yield "duplicate" if last_char else "blank"
        else:
            yield None if last_char in ".!?" else "truncated"


def search(turns, costs=EditCosts()):
    """Find the cheapest repair of ``(role, text, fault)`` turns, breaking ties by audit string."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, lines = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, lines
        transitions = [(costs.insert, "I", 0, speaker, "") for speaker in SPEAKER_ROLES]
        for role, text, fault in turns[position : position + 1]:
            heapq.heappush(
                queue, (cost + costs.delete, audit + "D", position + 1, initials, lines)
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                transitions.append((penalty, "K", 1, role, text))
                transitions += [
                    (penalty + costs.rerole, "R", 1, speaker, text)
                    for speaker in SPEAKER_ROLES
                ]
        for edit_cost, edit, n_consumed, role, text in transitions:
            next_state = (
                position + n_consumed,
                initials + (role[:1] or "?"),
                (*lines, f"{role}:{text}"),
            )
            heapq.heappush(queue, (cost + edit_cost, audit + edit, *next_state))


def expected_digests(rows):
    for conv_id, turns in group_by_conversation(rows).items():
        turn_faults, turn_numbers = list(faults(turns)), {
            turn for turn, _, _ in turns
        } - {None}
        cost, audit, lines = search(
            [(role, text, x) for (_, role, text), x in zip(turns, turn_faults)]
        )
        initials = [role[:1] for _, role, _ in turns]
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(turn_faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)),
            cost,
            audit,
            sha256("\n".join(lines).encode()).hexdigest(),
        )


def symbols_to_turns(symbols):
    fault_by_symbol = {"_": "blank", "=": "duplicate"}
    return [
        (x.lower(), "", "truncated" if x.isupper() else fault_by_symbol.get(x))
        for x in symbols
    ]


def make_malformed_conversation(conv_id, n_turns):
    rng = random.Random(conv_id)
    for turn in range(n_turns):
        role = rng.choice(
            [SPEAKER_ROLES[turn % 2]] * 6 + ["user", "system", "tool", "admin", None]
        )
        text = rng.choice(
            [f"Turn {turn}."] * 6 + [f"Cut {turn}", "Again!", "Again!", " ", None]
        )
        yield from [(conv_id, turn, role, text)] * rng.choice([1] * 8 + [0, 2])


@given(st.lists(st.text("uas_", min_size=1, max_size=40), min_size=1))
def test_re_pair_is_lossless_and_leaves_no_repeated_pairs(strings):
    rules, compressed = re_pair(strings)
    pairs = [pair for symbols in compressed for pair in pairwise(symbols)]
    assert len(pairs) == len(set(pairs))
    for symbol, pair in reversed(rules.items()):
        compressed = [symbols.replace(symbol, pair) for symbols in compressed]
    assert compressed == strings


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 1, 3)]
)
def test_min_cost_repair_matches_reference_on_short_and_long_sequences(costs):
    rng = random.Random(0)
    sequences = ["".join(x) for n in (1, 2, 3) for x in product(SYMBOLS, repeat=n)]
    sequences += ["".join(x) for x in product("suaU", repeat=5)]
    sequences += ["".join(rng.choices(SYMBOLS, k=n)) for n in (70, 300, 1100)]
    sequences += ["u" * 300, "uaa" * 400, "U" * 129 + "_" * 200 + "a" * 64]
    matrices = compute_transfer_matrices(sequences, costs)
    for symbols in sequences:
        assert (
            find_min_cost_repair([matrices[symbols]], costs)
            == search(symbols_to_turns(symbols), costs)[:2]
        )


def test_matrix_products_are_reused_across_conversations(monkeypatch):
    calls, multiply = [], edit_matrices.multiply
    monkeypatch.setattr(
        edit_matrices, "multiply", lambda *args: calls.append(1) or multiply(*args)
    )
    sequences = ["s" + "ua" * n for n in range(400, 500)]
    compute_transfer_matrices(sequences, EditCosts())
    assert len(calls) < sum(map(len, sequences)) / 100


def test_repair_returns_expected_report_and_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 2, "user", "What is"),
        (1, 3, "user", "What is"),
        (1, 6, "user", "An answer."),
    ]
    report, turns = repair_conversations(make_chat_turns_df(spark, rows))
    assert to_multiset(report) == to_multiset([(1, 2, 0, 1, 1, 3, 8, "KIKKDR")])
    sorted_turns = turns.orderBy("segment", "position").select(
        "turn", "role", "text", "edit"
    )
    assert sorted_turns.collect() == [
        (0, "system", "Be brief.", "keep"),
        (None, "user", "", "insert"),
        (1, "assistant", "Hello.", "keep"),
        (2, "user", "What is", "keep"),
        (6, "assistant", "An answer.", "rerole"),
    ]


def test_digests_match_reference_on_malformed_and_edge_case_chats(shuffling_spark):
    lengths = {conv_id: 1 + conv_id % 12 for conv_id in range(10, 200)} | {200: 700}
    rows = EDGE_CASE_TURNS + [
        row for item in lengths.items() for row in make_malformed_conversation(*item)
    ]
    turns = make_chat_turns_df(shuffling_spark, rows)
    assert to_multiset(repair_digests(turns, turns)) == to_multiset(
        expected_digests(rows)
    )


def test_empty_conversation_needs_no_repair(spark):
    empty_df = make_chat_turns_df(spark, [])
    expected = make_chat_turns_df(spark, [(5, 0, "user", "Lost.")])
    assert to_multiset(repair_digests(empty_df, expected)) == to_multiset(
        [(5, *[0] * 6, "", sha256().hexdigest())]
    )
    assert repair_digests(empty_df, empty_df).collect() == []


def test_large_conversation_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = session.range(20_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') role",
        "id || '.' text",
    )
    report, repaired = repair_conversations(turns.filter("turn != 10000"))
    assert report.first().audit == "K" * 10_000 + "I" + "K" * 9_999
    assert get_max_partition_fraction(repaired) < 0.5


def test_repairs_large_conversation_with_null_turn_numbers(spark):
    turns = spark.range(100_000).selectExpr(
        "1 AS conv_id", "NULL AS turn", "'user' AS role", "id % 50000 || '.' AS text"
    )
    report, repaired = repair_conversations(turns)
    assert report.first().audit == "KDRD" * 25_000 and repaired.count() == 50_000


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="must cost"):
        EditCosts(insert=0)
