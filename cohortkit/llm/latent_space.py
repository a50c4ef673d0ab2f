"""Latent semantic analysis of passages using hashed TF-IDF vectors and a randomised SVD.

The decomposition uses subspace iteration (Halko, Martinsson and Tropp, "Finding structure with
randomness", 2011). The passage matrix stays distributed: each task multiplies its rows by a
fixed-size thin matrix, and only the sum of these products is decomposed in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortkit.llm import arrays
from cohortkit.llm.arrays import Batches
from cohortkit.llm.frames import broadcasting, small_batches, sum_over_tasks

# Words are hashed to term ids for IDF weighting; signed feature hashing then maps the terms to
# fewer columns. Term 0 is padding and has zero weight.
N_TERMS = 1 << 20
COLUMN_BITS = 13
N_COLUMNS = 1 << COLUMN_BITS
# Sliding window stride. A passage spans two strips, so consecutive passages overlap by half.
STRIP_WORDS = 16
ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
# Scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
OVERSAMPLING = 16
# Fitting visits every column once per block, so blocks are large. Gathers fit in the CPU cache.
BLOCK_BYTES = 1 << 21
BLOCK_ROWS = 1 << 14
GATHER_BATCH_ROWS = 256
# An explicit Gram matrix takes 136 MB, so it only pays off with at least this many passages.
MIN_TABLE_ROWS = 1 << 16
# The Gram matrix accumulates in float32, so start a new one after this many passages.
ROWS_PER_TABLE = 1 << 20
BAND_COLUMNS = 128
# Keep batches slightly smaller than a block to leave each task memory for its Gram matrix.
FIT_BATCH_BYTES = BLOCK_BYTES * 7 // 8

# A matrix of term ids and a scale factor for each row.
Block = tuple[np.ndarray, np.ndarray]


class HashedWords(NamedTuple):
    """Word hashes for several texts, stored as a flat array with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Hash case-insensitive words: alphanumeric runs or single unspaced-script characters."""
        normalized = pc.replace_substring_regex(
            texts, f"{NON_ASCII_SEPARATOR_PATTERN}|({UNSPACED_SCRIPT_PATTERN})", r" \1 "
        )
        return cls(*arrays.hash_words(normalized, ASCII_SEPARATORS))

    def strips(self) -> tuple[np.ndarray, np.ndarray]:
        """Return fixed-width term rows and per-text offsets. Each text ends with a padding row."""
        n_words = np.diff(self.offsets)
        offsets = arrays.lengths_to_offsets(-(-n_words // STRIP_WORDS) + 1)
        strips = np.zeros(offsets[-1] * STRIP_WORDS, np.int32)
        strips[arrays.ranges(offsets[:-1] * STRIP_WORDS, n_words)] = hashes_to_terms(
            self.hashes
        )
        return strips.reshape(-1, STRIP_WORDS), offsets


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids."""
    return np.maximum(hashes.astype(np.int32) & N_TERMS - 1, 1)


def build_padded_terms(passages: Sequence[np.ndarray]) -> np.ndarray:
    """Convert each passage's word hashes to a zero-padded row of term ids."""
    terms = np.zeros((len(passages), max(map(len, passages))), np.int32)
    for row, hashes in zip(terms, passages):
        row[: len(hashes)] = hashes_to_terms(np.asarray(hashes))
    return terms


def encode_terms(corpus: DataFrame) -> DataFrame:
    """Encode each ``text`` as binary ``terms``, which can replace it for weighting and fitting."""

    def encode_batches(batches: Batches) -> Batches:
        for _, terms, offsets in _iter_text_terms(batches):
            yield pa.record_batch({"terms": arrays.binary_array(terms, offsets)})

    return corpus.select("text").mapInArrow(encode_batches, "terms binary")


def compute_term_weights(corpus: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's signed inverse document frequency (IDF) and the document count."""

    def count_document_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(N_TERMS, np.int64)
        for batch, terms, offsets in _iter_text_terms(batches):
            doc_term_keys = (
                arrays.lengths_to_parent_indices(np.diff(offsets)) * N_TERMS + terms
            )
            doc_term_keys = doc_term_keys.astype(
                np.min_scalar_type(len(batch) * N_TERMS)
            )
            np.add.at(counts, arrays.distinct(doc_term_keys) & N_TERMS - 1, 1)
            counts[0] += len(batch)
        return counts

    input_df = corpus.select("terms" if "terms" in corpus.columns else "text")
    counts = sum_over_tasks(
        input_df, count_document_frequencies, np.zeros(N_TERMS, np.int64)
    )
    signs = 1 - 2 * (np.arange(N_TERMS) // N_COLUMNS % 2)
    weights = signs * (1 + np.log((1 + counts[0]) / (1 + counts)))
    weights[0] = 0
    return weights.astype(np.float32), int(counts[0])


def norms(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row's TF-IDF vector, or 1 for an empty row."""
    return _l2_norms(_tfidf_entries(terms, weights)[1])


def project(terms: np.ndarray, weights: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Project each row's TF-IDF vector into the latent space."""
    latent = np.empty((len(terms), 1, basis.shape[1]), np.float32)
    term_weights = weights.take(terms)[:, None]
    columns = (terms & N_COLUMNS - 1).astype(np.intp)
    # Process a few rows at a time so that the gathered basis rows stay in the CPU cache.
    for start in range(0, len(terms), 16):
        rows = slice(start, start + 16)
        np.matmul(
            term_weights[rows], basis.take(columns[rows], axis=0), out=latent[rows]
        )
    return latent[:, 0]


def right_singular_vectors(
    passages: DataFrame, weights: np.ndarray, rank: int, n_passes: int = 2
) -> np.ndarray:
    """Compute the top right singular vectors of the passage matrix.

    Each matrix row is the L2-normalized TF-IDF vector of ``words``, multiplied by ``scale``. An
    input row may provide ``text`` or ``terms`` instead. It is then split into passages, and its
    squared scale is divided among them in proportion to word count. The vectors are stored as
    float16, whose rounding error is far below the truncation error.
    """
    spark = passages.sparkSession
    sketch_size = rank + OVERSAMPLING

    def compute_gram_product(batches: Batches) -> np.ndarray:
        weights, basis = state_bc.value
        if basis is None:
            basis = np.random.default_rng(0).standard_normal(
                (N_COLUMNS, sketch_size), np.float32
            )
        blocks = (
            (terms[start : start + BLOCK_ROWS], scales[start : start + BLOCK_ROWS])
            for terms, scales in _iter_passage_blocks(batches)
            for start in range(0, len(terms), BLOCK_ROWS)
        )
        return times_gram_matrix(blocks, weights, basis.astype(np.float32, copy=False))

    basis, zero_value = None, np.zeros((N_COLUMNS, sketch_size), np.float32)
    for _ in range(n_passes):
        with broadcasting(spark, (weights, basis)) as state_bc, small_batches(
            spark, FIT_BATCH_BYTES
        ):
            basis = sum_over_tasks(
                passages, compute_gram_product, zero_value, _left_singular_vectors
            )
    return np.ascontiguousarray(basis[:, :rank])


def times_gram_matrix(
    blocks: Iterator[Block], weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where ``A`` stacks the blocks' scaled unit TF-IDF rows.

    ``A.T @ (A @ basis)`` touches two basis-width rows per word. ``(A.T @ A) @ basis`` adds one
    scalar per word pair in a passage, which is much cheaper once there are many passages.
    """
    total = np.zeros(basis.shape, np.float32)
    while buffered := list(_take_blocks(blocks, MIN_TABLE_ROWS)):
        if (n_rows := sum(len(terms) for terms, _ in buffered)) >= MIN_TABLE_ROWS:
            gram_blocks = chain(buffered, _take_blocks(blocks, ROWS_PER_TABLE - n_rows))
            _accumulate_gram_product(total, gram_blocks, weights, basis)
            continue
        for terms, scales in buffered:
            latent = project(terms, weights, basis)
            latent *= np.square(scales / norms(terms, weights), dtype=np.float32)[
                :, None
            ]
            _accumulate_transpose_product(total, terms, weights, latent)
    return total


def _tfidf_entries(
    terms: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's column indices and TF-IDF values, sorted by column and transposed.

    A term repeated within a row has its total value at the last occurrence and 0 at the others.
    """
    # Rotate the bits so that the column index is most significant.
    keys = terms.astype(np.uint32)
    shift = 32 - COLUMN_BITS
    keys = np.sort(keys << shift | keys >> COLUMN_BITS, axis=1).T.copy()
    columns = keys >> shift
    values = weights.take(keys << COLUMN_BITS | columns)
    for (previous, current), is_duplicate in zip(
        pairwise(values), keys[1:] == keys[:-1]
    ):
        carry = previous * is_duplicate
        previous -= carry
        current += carry
    return columns, values


def _l2_norms(values: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.square(values).sum(axis=0), 1))


def _take_blocks(blocks: Iterator[Block], n_rows: int) -> Iterator[Block]:
    """Yield blocks until they total at least ``n_rows`` rows or the iterator is exhausted."""
    while n_rows > 0 and (block := next(blocks, None)):
        n_rows -= len(block[0])
        yield block


def _iter_text_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch slice with its flattened term ids and per-text offsets."""
    for batch in batches:
        if "terms" in batch.schema.names:
            for chunk in arrays.slice_batches([batch], BLOCK_BYTES, "terms"):
                data, offsets = arrays.flatten_strings(chunk["terms"])
                terms = data.view(np.int32)
                yield chunk, terms, offsets // terms.itemsize
        elif "text" in batch.schema.names:
            for chunk in arrays.slice_batches([batch], BLOCK_BYTES):
                hashes, offsets = HashedWords.of(chunk["text"])
                yield chunk, hashes_to_terms(hashes), offsets


def _iter_passage_blocks(batches: Batches) -> Iterator[Block]:
    """Yield term ids and scales for explicit passages and for passages split from texts."""
    passage_length = 2 * STRIP_WORDS
    for batch in batches:
        if len(passages := batch.select(["words", "scale"]).drop_null()):
            terms = build_padded_terms(passages["words"].to_numpy(zero_copy_only=False))
            yield terms, passages["scale"].to_numpy()
        for chunk, flat_terms, offsets in _iter_text_terms([batch]):
            n_words = np.diff(offsets)
            n_passages = -(-n_words // passage_length)
            starts = arrays.lengths_to_offsets(n_passages) * passage_length
            terms = np.zeros(starts[-1], np.int32)
            terms[arrays.ranges(starts[:-1], n_words)] = flat_terms
            terms = terms.reshape(-1, passage_length)
            doc_indices = arrays.lengths_to_parent_indices(n_passages)
            word_fractions = np.count_nonzero(terms, axis=1) / n_words[doc_indices]
            yield terms, chunk["scale"].to_numpy()[doc_indices] * np.sqrt(
                word_fractions
            )


def _accumulate_transpose_product(
    total: np.ndarray, terms: np.ndarray, weights: np.ndarray, latent: np.ndarray
) -> None:
    """Add ``A.T @ latent`` to ``total`` in place, where ``A`` is the TF-IDF matrix of ``terms``."""
    positions = np.flatnonzero(terms)
    entries = terms.ravel()[positions]
    columns = (entries & N_COLUMNS - 1).astype(np.uint16)
    order = np.argsort(columns, kind="stable")
    columns = columns[order]
    rows = positions[order] // terms.shape[1]
    values = weights[entries[order]]
    starts, _ = arrays.runs(columns, np.arange(len(rows)) // GATHER_BATCH_ROWS)
    segments = pairwise([*starts.tolist(), len(rows)])
    for column, (start, end) in zip(columns[starts].tolist(), segments):
        total[column] += values[start:end].dot(latent.take(rows[start:end], axis=0))


def _accumulate_gram_product(
    total: np.ndarray, blocks: Iterable[Block], weights: np.ndarray, basis: np.ndarray
) -> None:
    """Multiply the blocks' Gram matrix by ``basis`` and add the result to ``total`` in place.

    The matrix is represented as ``L + L.T``, with lower triangle ``L`` stored in rectangular bands.
    """
    # NumPy's `add.at` is many times slower with the copied dtype of an unpickled array.
    weights = weights.view(np.float32).reshape(-1, N_COLUMNS)
    # Order frequent columns last so that most pairs fall in a few rows of the triangle.
    order = np.argsort(np.exp(-abs(weights)).sum(axis=0))
    inverse_order = np.argsort(order).astype(np.int32)
    weights = weights[:, order].ravel()
    row_offsets = arrays.lengths_to_offsets(
        (np.arange(N_COLUMNS) // BAND_COLUMNS + 1) * BAND_COLUMNS
    )
    triangle = np.full(row_offsets[-1], 0, np.float32)
    for terms, scales in blocks:
        remapped_terms = terms & -N_COLUMNS | inverse_order.take(terms & N_COLUMNS - 1)
        columns, values = _tfidf_entries(remapped_terms, weights)
        values *= (scales / _l2_norms(values)).astype(np.float32)
        columns = columns.astype(np.intp)
        for i, (column, value) in enumerate(zip(columns, values)):
            start = row_offsets[column]
            np.add.at(triangle, start + column, value * value / 2)
            for j in range(i):
                np.add.at(triangle, start + columns[j], value * values[j])
    basis = basis[order]
    product = np.zeros_like(total)
    for low, high in pairwise(range(0, N_COLUMNS + 1, BAND_COLUMNS)):
        band = triangle[row_offsets[low] : row_offsets[high]].reshape(
            BAND_COLUMNS, high
        )
        product[low:high] += band @ basis[:high]
        product[:high] += band.T @ basis[low:high]
    total += product[inverse_order]


def _left_singular_vectors(thin: np.ndarray) -> np.ndarray:
    """Return left singular vectors by descending singular value, dropping numerical noise."""
    thin = thin.astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(thin.T @ thin)
    significant = np.flatnonzero(eigenvalues > 1e-12 * eigenvalues[-1])[::-1]
    return (
        thin @ (eigenvectors[:, significant] / np.sqrt(eigenvalues[significant]))
    ).astype(np.float16)
