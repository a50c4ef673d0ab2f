"""Distributed byte-level BPE that encodes each distinct word in the corpus exactly once.

Texts are split into words (pre-tokens) one block at a time. Each block is dictionary-encoded: it
stores a word index per position, and its distinct words are hash-partitioned into shards. Each
shard encodes the words from all blocks, and the token ids are then joined back to their blocks and
expanded by position. Positions are never shuffled to the shards, and even the most frequent word is
sent at most once per block.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import arrays
from cohortkit.llm.arrays import Batches, BoundedCache
from cohortkit.llm.frames import (
    estimate_shard_count,
    repartition_by_keys,
    materialize_bucketed,
    select_texts,
)
from cohortkit.sources.files import FileSystem

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"
BLOCK_BYTES = 8 << 20
# Bytes of input text per shard of distinct words.
SHARD_BYTES = 32 << 20
DECODE_BATCH_BYTES = 2 << 20
# This byte never occurs in UTF-8.
WORD_SEPARATOR = b"\xff"

BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, n_words array<long>, positions binary, shards binary,"
    " parcels array<struct<shard: long, words: binary>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ranks, which are also the token ids, and a pre-tokenization regex."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(
            None, map(str.split, FileSystem(spark, path).read_text(path).splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and the token ``ids`` of its full text.

    There are no special tokens, and ties between equal pairs are merged leftmost first. Null or
    empty text yields no token ids. Duplicate rows and null ``doc_id`` values are preserved, and an
    empty input gives an empty result.
    """
    if any(bytes([byte]) not in vocabulary.ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary must have a token for each of the 256 bytes"
        )
    corpus_df = select_texts(docs_df)
    pattern = vocabulary.pattern
    unsupported_letters = _unsupported_letter_class()
    ranks_bc = docs_df.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    n_shards = estimate_shard_count(
        corpus_df, F.octet_length("text"), SHARD_BYTES, per_partition=1
    )

    def pretokenize(batches: Batches) -> Batches:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in arrays.slice_batches(batches, BLOCK_BYTES):
            block_pattern = _exclude_letters(
                pattern, unsupported_letters, batch["text"]
            )
            yield _split_block(batch, next(block_ids), block_pattern, n_shards)

    def encode_words(batches: Batches) -> Batches:
        encoder = tiktoken.Encoding(
            "whole words",
            pat_str="(?s).+",
            mergeable_ranks=ranks_bc.value,
            special_tokens={},
        )
        cache = BoundedCache(lambda word: _encode_with_end_marker(encoder, word))
        current_shard = None
        for batch in batches:
            payloads = []
            for shard, words in zip(
                batch["shard"].to_pylist(), batch["words"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    cache.clear()
                words = zstandard.decompress(words).split(WORD_SEPARATOR)
                payloads.append(
                    zstandard.compress(b"".join(map(cache.__getitem__, words)))
                )
            yield batch.drop_columns("words").append_column(
                "ids", pa.array(payloads, pa.binary())
            )

    blocks_df = materialize_bucketed(
        corpus_df.mapInArrow(pretokenize, BLOCK_SCHEMA), "block"
    )
    words_df = repartition_by_keys(
        blocks_df.select("block", F.inline("parcels")), "shard"
    ).sortWithinPartitions("shard")
    token_ids_df = words_df.mapInArrow(
        encode_words, "block long, shard long, ids binary"
    )
    cogrouped = (
        blocks_df.drop("parcels")
        .groupBy("block")
        .cogroup(token_ids_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(_reassemble_block, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    ``decoded`` is null if ``ids`` is null or contains an unknown id. The id-to-token lookup table
    is no larger than the vocabulary, so it is broadcast and joined within each task.
    """
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens_bc = encoded_df.sparkSession.sparkContext.broadcast(tokens_by_id)

    def decode_batches(batches: Batches) -> Batches:
        known_ids = pa.array(tokens_bc.value, pa.int32())
        token_bytes = pa.array(tokens_bc.value.values())
        for batch in arrays.slice_batches(batches, DECODE_BATCH_BYTES, "ids"):
            ids = batch["ids"]
            flat_tokens = token_bytes.take(pc.index_in(ids.flatten(), known_ids))
            offsets = arrays.lengths_to_offsets(
                ids.value_lengths().fill_null(0).to_numpy()
            )
            token_lists = pa.ListArray.from_arrays(
                offsets, flat_tokens, mask=ids.is_null()
            )
            yield batch.append_column("decoded", pc.binary_join(token_lists, b""))

    token_ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return token_ids_df.mapInArrow(
        decode_batches, "doc_id long, ids array<int>, decoded binary"
    )


def _unsupported_letter_class() -> str:
    """Return a character class of letters and digits known to ``regex`` but not yet to ``tiktoken``."""
    chars = (
        np.r_[0x80:0xD800, 0xE000:0x40000].astype("<u4").tobytes().decode("utf-32-le")
    )
    candidates = "".join(
        filterfalse(str.isalnum, "".join(regex.findall(LETTERS_AND_DIGITS, chars)))
    )
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe",
        pat_str=LETTERS_AND_DIGITS,
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    unsupported = np.array(
        sorted(map(ord, set(candidates) - set(probe.decode(probe.encode(candidates)))))
    )
    runs = zip(*arrays.runs(unsupported - np.arange(len(unsupported))))
    return "".join(
        f"{chr(unsupported[start])}-{chr(unsupported[start + n - 1])}"
        for start, n in runs
    )


def _exclude_letters(pattern: str, letters: str, texts: pa.Array) -> str:
    """Rewrite the pattern to treat ``letters`` as symbols instead of letters or digits.

    The rewritten pattern is slower, so it is used only if one of ``letters`` occurs in ``texts``.
    """
    if (
        not letters
        or not pc.any(pc.match_substring_regex(texts, f"[{letters}]")).as_py()
    ):
        return pattern
    return "(?V1)" + regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{letters}]]", pattern
    )


def _split_block(
    batch: pa.RecordBatch, block: int, pattern: str, n_shards: int
) -> pa.RecordBatch:
    """Pre-tokenize a block into one row: a word index per position, and distinct words by shard."""
    find_words = regex.compile(pattern).findall
    word_to_index = defaultdict(count().__next__)
    positions = array("I")
    n_words = []
    for text in batch["text"]:
        words = find_words(text.as_py())
        positions.fromlist(list(map(word_to_index.__getitem__, words)))
        n_words.append(len(words))
    words = np.array([word.encode() for word in word_to_index], object)
    shards = np.fromiter(map(zlib.crc32, words), np.uint32) % np.uint32(n_shards)
    order = np.argsort(shards, kind="stable")
    payloads = [
        (
            int(shards[order[start]]),
            zstandard.compress(WORD_SEPARATOR.join(words[order[start:end]])),
        )
        for start, end in pairwise(
            arrays.lengths_to_offsets(arrays.runs(shards[order])[1])
        )
    ]
    payloads_type = pa.list_(pa.struct({"shard": pa.int64(), "words": pa.binary()}))
    return pa.record_batch(
        {
            "block": [block],
            "doc_ids": arrays.list_array(batch["doc_id"], np.array([0, len(batch)])),
            "n_words": [n_words],
            "positions": [_compress_uint32(np.array(positions, np.uint32))],
            "shards": [_compress_uint32(shards)],
            "parcels": pa.array([payloads], payloads_type),
        }
    )


def _encode_with_end_marker(encoder: tiktoken.Encoding, word: bytes) -> bytes:
    """Encode a word as packed token ids, with the last id bitwise-inverted as an end marker."""
    ids = encoder.encode_ordinary(word.decode())
    ids[-1] = ~ids[-1]
    return array("i", ids).tobytes()


def _reassemble_block(blocks: pa.Table, parcels: pa.Table) -> pa.Table:
    """Rebuild each document's token ids from the encoded distinct words of its block."""
    [block] = blocks.to_pylist()
    packed_ids = b"".join(
        map(zstandard.decompress, parcels.sort_by("shard")["ids"].to_pylist())
    )
    ids = np.frombuffer(packed_ids, np.int32)
    lengths = np.diff(np.flatnonzero(ids < 0), prepend=-1)
    ids_by_shard = arrays.list_array(
        np.where(ids < 0, ~ids, ids), arrays.lengths_to_offsets(lengths)
    )
    ids_by_word = ids_by_shard.take(
        np.argsort(np.argsort(_decompress_uint32(block["shards"]), kind="stable"))
    )
    ids_by_position = ids_by_word.take(_decompress_uint32(block["positions"]))
    offsets = ids_by_position.offsets.to_numpy()[
        arrays.lengths_to_offsets(block["n_words"])
    ]
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    pa.default_memory_pool().release_unused()
    return pa.table(
        {"doc_id": doc_ids, "ids": arrays.list_array(ids_by_position.values, offsets)}
    )


def _compress_uint32(values: np.ndarray) -> bytes:
    """Compress uint32 values split into byte planes, since the high bytes are nearly constant."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_uint32(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return planes.T.ravel().view(np.uint32)
