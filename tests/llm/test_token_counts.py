"""Test chunked token counts against tokenizing each text in a single pass."""

import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cohortkit.llm import queries
from cohortkit.llm.chunk_encoder import ChunkEncoder, validate_tokenizer_definition
from cohortkit.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support.compare import to_multiset


def count_tokens_unchunked(tokenizer_path, rows):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(rows, texts, encodings)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_small_chunks_of_edge_case_texts_match_unchunked_counts(
    spark, tokenizer_dir, name
):
    rng = random.Random(9)
    fragments = [
        *"aeZ9.'<|é日🙂İΣ\u0301\u0323\u0338\u1100\u1161\u11a8\x1c",
        "'ll",
        "'re",
        "<|endoftext|>",
    ]
    whitespace = [" ", "\n", "\xa0", "\u2000", " " * 70]
    alphabets = (
        rng.sample(fragments + whitespace, rng.randint(2, 12)) for _ in range(400)
    )
    rows = list(
        enumerate("".join(rng.choices(alphabet, k=300)) for alphabet in alphabets)
    )
    path = f"{tokenizer_dir}/{name}"
    counts = count_tokens(
        make_documents_df(spark, rows), path, chunk_chars=67, overlap_chars=60
    ).collect()
    assert to_multiset(row[:3] for row in counts) == to_multiset(
        count_tokens_unchunked(path, rows)
    )
    assert sum(row.n_chunks > 3 for row in counts) > 200


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_encoder_matches_tokenizer_on_unicode_alphanumerics(tokenizer_dir, name):
    encoder = ChunkEncoder(Path(tokenizer_dir, name).read_text())
    chars = [
        chr(code_point) for code_point in range(0x3400) if chr(code_point).isalnum()
    ]
    for first, second in zip(chars, chars[1:] + chars[:1]):
        text = f"{first}{second} x{first}{second}'s\n{first}<|endoftext|>"
        assert encoder.encode(text, 0, 0)[0] == len(encoder.tokenizer.encode(text))


def test_overlap_expands_to_cover_long_word(spark, tokenizer_dir):
    rows = [
        (1, "short words " * 1000),
        (2, "short words " * 500 + "x" * 500 + " more" * 1100),
    ]
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    counts_df = count_tokens(
        make_documents_df(spark, rows), path, chunk_chars=100, overlap_chars=50
    )
    expected = [
        (*row, n_chunks)
        for row, n_chunks in zip(count_tokens_unchunked(path, rows), [120, 14])
    ]
    assert to_multiset(counts_df) == to_multiset(expected)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    counts_df = count_tokens(odd_docs, path, chunk_chars=300).drop("n_chunks")
    assert to_multiset(counts_df) == to_multiset(
        count_tokens_unchunked(path, EDGE_CASE_ROWS)
    )
    assert count_tokens(no_docs, path).isEmpty()


def test_sample_matches_unchunked_counts(spark, sample_dir, tokenizer_dir):
    expected = count_tokens_unchunked(
        f"{tokenizer_dir}/word_bpe_49k.json", read_sample_rows(sample_dir)
    )
    counts_df = queries.token_counts(spark, sample_dir).drop("n_chunks")
    assert to_multiset(counts_df) == to_multiset(
        (*row, row[2] > 2048) for row in expected
    )


def test_rejects_unsupported_tokenizer_config(tokenizer_dir):
    definition = json.loads(Path(tokenizer_dir, "byte_bpe_50k.json").read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="cannot be spliced"):
        validate_tokenizer_definition(json.dumps(definition))
