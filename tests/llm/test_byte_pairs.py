"""Test byte-level BPE over distinct words against a reference that encodes each full text."""

import hashlib
import random

import pytest
import tiktoken

from cohortkit.llm import byte_pairs, queries
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.compare import to_multiset
from tests.support.plans import get_executed_plan


@pytest.fixture(scope="module")
def vocabulary(spark, tokenizer_dir):
    return queries.load_bpe_vocabulary(spark, tokenizer_dir)


@pytest.fixture(scope="module")
def encode_whole(vocabulary):
    return tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_edge_case_and_random_texts_round_trip(
    spark, vocabulary, encode_whole, monkeypatch
):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 3000)
    rng = random.Random(8)
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u3000aZ9²é\u0301日🙂.'",
        "'s",
        "'LL",
        "  ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(200)]
    all_chars = (
        chr(codepoint)
        for codepoint in range(0x32000)
        if not 0xD800 <= codepoint < 0xE000
    )
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, "'s".join(all_chars)], 100)]
    decoded = byte_pairs.decode(
        byte_pairs.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    )
    actual = [
        (row.doc_id, hash(tuple(row.ids)), hash(bytes(row.decoded)))
        for row in decoded.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, hash(tuple(encode_whole(text or ""))), hash((text or "").encode()))
        for doc_id, text in rows
    )


def test_sample_digests_match_reference(spark, sample_dir, encode_whole):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (doc_id, text, encode_whole(text))
        for doc_id, text in read_sample_rows(sample_dir)
    )
    assert to_multiset(queries.byte_pair_digests(spark, sample_dir)) == to_multiset(
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(1, [31373]), (2, None), (3, [31373, 99_999]), (4, [None]), (5, [])]
    decoded = byte_pairs.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert [row.decoded for row in sorted(decoded.collect())] == [
        b"hello",
        None,
        None,
        None,
        b"",
    ]


def test_only_words_and_their_ids_are_shuffled(spark, vocabulary):
    encoded = byte_pairs.encode(
        make_documents_df(spark, [(1, None), (2, "")]), vocabulary
    )
    assert get_executed_plan(encoded).count("Exchange") == 2
    assert sorted(encoded.collect()) == [(1, []), (2, [])]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(no_docs, vocabulary):
    assert byte_pairs.decode(
        byte_pairs.encode(no_docs, vocabulary), vocabulary
    ).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        byte_pairs.encode(no_docs, byte_pairs.Vocabulary({b"a": 0}))
