"""Tests for periodic run detection, checked against brute force."""

import random
from hashlib import sha256
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm.digests import periodic_run_digests
from cohortkit.llm.periodic_runs import find_periodic_runs, compute_runs
from cohortkit.llm.suffix_tree import SuffixForest
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support.compare import to_multiset
from tests.support.plans import get_executed_plan


def brute_force_runs(words, min_length=12):
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        match_mask = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).tolist():
            if end - start >= max(period, min_length - period):
                period_by_span.setdefault((start, end - start + period), period)
    runs = [
        (start, length, period) for (start, length), period in period_by_span.items()
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_digest(doc_id, text):
    words = (text or "").encode().split()
    runs = brute_force_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    return (
        doc_id,
        len(runs),
        *(
            (*longest_run, 1000 * longest_run[1] // longest_run[2])
            if runs
            else [None] * 4
        ),
        sha256(
            "".join(
                f"{start},{length},{period}\n" for start, length, period in runs
            ).encode()
        ).hexdigest(),
        sha256(
            b" ".join(
                word for i, word in enumerate(words) if i not in dropped_positions
            )
        ).hexdigest(),
    )


def fibonacci_word(n):
    previous, word = "a", "ab"
    while len(word) < n:
        previous, word = word, word + previous
    return word


def make_text_with_repeats(seed):
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(0, 6)):
        repeat_unit = rng.choices(["ha", "Ha", "so", "é"], k=rng.randint(1, 9))
        words += (repeat_unit * 8)[: rng.randint(1, 30)] + random_text(
            rng.randint(0, 3), seed
        ).split()
    return "".join(word + rng.choice([" ", "\n", "\t \r"]) for word in words)


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=40), min_size=1, max_size=3
    )
)
@settings(deadline=None, database=None)
def test_suffix_forest_sorts_suffixes_and_computes_common_extensions(sequences):
    ordered = SuffixForest(sequences)
    unordered = SuffixForest(sequences, False)
    offset = 0
    for symbols in sequences:
        positions = range(len(symbols) + 1)
        visits = ordered.visits[offset : offset + len(positions)]
        assert np.argsort(visits).tolist() == sorted(
            positions, key=lambda i: symbols[i:]
        )
        pairs = [(a, b) for a in positions for b in positions if a != b]
        expected = [len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs]
        for forest in (ordered, unordered):
            assert (
                forest.common_extension(*offset + np.array(pairs).T).tolist()
                == expected
            )
        offset += len(positions)


def test_all_short_sequences_match_brute_force_individually_and_batched():
    for alphabet, max_length in [("ab", 11), ("abc", 6)]:
        texts = [
            words
            for n in range(max_length + 1)
            for words in product(alphabet, repeat=n)
        ]
        expected = [brute_force_runs(words, 2) for words in texts]
        assert [compute_runs([words], 2)[0] for words in texts] == expected
        assert compute_runs([*texts, (), ()], 2) == [*expected, [], []]


def test_finds_nested_runs_in_fibonacci_word():
    words = list(fibonacci_word(900))
    assert compute_runs([words], 12) == [brute_force_runs(words)]


@pytest.mark.parametrize("min_length", [2, 5, 12, 13])
def test_respects_min_length(min_length):
    texts = [make_text_with_repeats(seed).split() for seed in range(300)]
    assert compute_runs(texts, min_length) == [
        brute_force_runs(words, min_length) for words in texts
    ]


def test_finds_and_collapses_run_in_known_example(spark):
    text = "start " + "to be or not " * 3 + "to be\nend " + "ha " * 11
    (row,) = find_periodic_runs(make_documents_df(spark, [(1, text)])).collect()
    assert [tuple(run) for run in row.runs] == [(1, 14, 4)]
    assert row.collapsed == "start to be or not end" + " ha" * 11


def test_digests_match_brute_force(spark):
    rows = [(seed, make_text_with_repeats(seed)) for seed in range(200)]
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 7] + [
        (7, " ".join(fibonacci_word(2000)))
    ]
    docs_df = make_documents_df(spark, rows)
    assert to_multiset(periodic_run_digests(docs_df)) == to_multiset(
        expected_digest(*row) for row in rows
    )


def test_long_texts_are_not_truncated(spark):
    rows = [
        (1, "x " * 100_000),
        (2, f"{random_text(40_000, 1)} " * 2 + "end"),
        (3, random_text(60_000, 2)),
    ]
    runs_by_doc = {
        row.doc_id: row.runs
        for row in find_periodic_runs(make_documents_df(spark, rows)).collect()
    }
    assert runs_by_doc == {1: [(0, 100_000, 1)], 2: [(0, 80_000, 40_000)], 3: []}


def test_handles_empty_input_and_avoids_shuffle(spark, no_docs, sample_dir):
    assert periodic_run_digests(no_docs).collect() == []
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert "Exchange" not in get_executed_plan(periodic_run_digests(docs_df))
