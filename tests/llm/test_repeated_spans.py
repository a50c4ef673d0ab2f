"""Test the suffix index and repeated span removal against brute-force references."""

import hashlib
import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import anchors, arrays, burrows_wheeler, queries, repeated_spans
from cohortkit.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support.compare import to_multiset


def reference_remove_spans(rows, min_length=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(text) - min_length + 1):
            first_doc_by_window.setdefault(text[offset : offset + min_length], doc_id)
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for offset in range(0 if doc_id is None else len(text) - min_length + 1):
            if first_doc_by_window[text[offset : offset + min_length]] < doc_id:
                removal_mask[offset : offset + min_length] = b"\1" * min_length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), kept_bytes


def remove_spans_with_spark(spark, rows, min_length=50):
    result_df = remove_repeated_spans(make_documents_df(spark, rows), min_length)
    for doc_id, n_bytes, spans, kept_bytes in result_df.collect():
        yield doc_id, n_bytes, tuple(map(tuple, spans)), bytes(kept_bytes)


@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=1, max_size=80), st.integers(1, 12)
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_lcp_array_matches_brute_force(symbols, limit):
    text = np.array(symbols, np.uint8)
    suffix_array = burrows_wheeler.sort_suffixes(text, limit)
    rotations = [
        bytes(symbols * (limit + 1))[offset : offset + limit] for offset in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(rotations))]
    assert (
        burrows_wheeler.compute_lcp_array(text[suffix_array - 1], limit).tolist()
        == expected
    )


def test_edge_cases_match_reference(spark):
    passage = random_text(40, 1)
    texts = [
        f"{passage} and again {passage}",
        f"<{passage[:49]}> <{passage[60:110]}>",
        passage[:50] + passage[100:150],
        "x" * 30,
        "x" * 30,
        "x" * 60,
        "é" * 40 + "à",
        "é" * 40 + "â",
        "b" + "a" * 100_000,
        random_text(60_000, 7)[200_000:300_000],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    assert to_multiset(remove_spans_with_spark(spark, rows)) == to_multiset(
        reference_remove_spans(rows)
    )


def test_duplicate_doc_ids_lose_only_repeated_spans(spark):
    first_text = random_text(40, 1)
    second_text = random_text(40, 2)
    rows = [
        (1, first_text),
        (2, first_text),
        (2, second_text),
        (2, f"{second_text} {first_text}"),
        (3, second_text),
    ]
    assert to_multiset(remove_spans_with_spark(spark, rows)) == to_multiset(
        reference_remove_spans(rows)
    )


def test_hash_collisions_do_not_cause_false_removals(spark, monkeypatch):
    original_hash = arrays.hash_stretches

    def colliding_hash(*args):
        return original_hash(*args) % np.uint64(16)

    monkeypatch.setattr(anchors, "hash_stretches", colliding_hash)
    rows = [(n, f"{random_text(30, n)} {random_text(12, n % 7)}") for n in range(60)]
    assert to_multiset(remove_spans_with_spark(spark, rows)) == to_multiset(
        reference_remove_spans(rows)
    )


@pytest.mark.parametrize("length", [8, 21])
def test_splitting_skewed_anchors_preserves_results(
    shuffling_spark, monkeypatch, length
):
    monkeypatch.setattr(repeated_spans, "INDEX_BYTES", 400)
    rng = random.Random(length)
    fragments = ["a", "b", "ab", "the same old phrase", "ü"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(300)
    ]
    actual = remove_spans_with_spark(shuffling_spark, rows, length)
    assert to_multiset(actual) == to_multiset(reference_remove_spans(rows, length))


def test_sample_digests_match_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_remove_spans(
            read_sample_rows(sample_dir)
        )
    ]
    assert to_multiset(queries.repeated_span_digests(spark, sample_dir)) == to_multiset(
        expected
    )


def test_handles_empty_input_and_null_text(spark, no_docs):
    assert remove_repeated_spans(no_docs).isEmpty()
    assert list(remove_spans_with_spark(spark, [(1, None)])) == [(1, 0, (), b"")]
