"""Detect and collapse periodic runs (consecutive exact repeats of a word sequence) in text.

Every run contains a period that is the longest Lyndon word at its position, under either the word
ordering or its reverse (Bannai et al., "The 'runs' theorem", 2017), so each position has two
candidate roots. Suffix trees of the document and its reversal answer longest common extension
queries in constant time, giving how far a root repeats in each direction. Documents are processed
independently, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cohortkit.llm.arrays import (
    Batches,
    slice_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from cohortkit.llm.frames import select_texts
from cohortkit.llm.suffix_tree import SuffixForest

# Sized so that a batch's suffix trees fit in the CPU cache.
BATCH_BYTES = 1 << 17

Run = tuple[int, int, int]

RUN_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(RUN_TYPE),
        "collapsed": pa.string(),
    }
)


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text for each row of ``docs``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``,
    a minimal ``period``, and a ``length`` of at least two periods and ``min_length`` words. Runs
    are maximal, may overlap, and are sorted by start, then period. The collapsed text drops every
    word after the first period of a run and joins the remaining words with single spaces.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows and null
    ids are preserved, and empty input gives empty output.
    """

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES):
            tokenized = [
                text.split() for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            runs_by_doc = compute_runs(tokenized, min_length)
            n_words = list(map(len, tokenized))
            collapsed = list(map(_collapse_runs, tokenized, runs_by_doc))
            yield pa.record_batch(
                [batch["doc_id"], n_words, runs_by_doc, collapsed], RESULT_SCHEMA
            )

    return select_texts(docs).mapInArrow(
        process_batches, from_arrow_schema(RESULT_SCHEMA)
    )


def compute_runs(
    documents: Sequence[Sequence[Hashable]], min_length: int
) -> list[list[Run]]:
    """Return each document's runs as ``(start, length, period)``, sorted by start and period."""
    # Encode each word as the index of its first occurrence.
    symbols = [list(map({}.setdefault, words, count())) for words in documents]
    forward = SuffixForest(symbols)
    backward = SuffixForest([sequence[::-1] for sequence in symbols], in_order=False)
    sizes = np.array(list(map(len, symbols))) + 1
    offsets = lengths_to_offsets(sizes)
    root_starts, root_ends = _find_lyndon_roots(forward.visits, offsets[1:] - 1)
    doc_indices = lengths_to_parent_indices(sizes)[root_starts]
    periods = root_ends - root_starts
    reverse_offsets = (offsets[:-1] + offsets[1:] - 1)[doc_indices]
    left_extensions = backward.common_extension(
        reverse_offsets - root_starts, reverse_offsets - root_ends
    )
    lengths = (
        left_extensions + periods + forward.common_extension(root_starts, root_ends)
    )

    run_indices = np.flatnonzero(lengths >= np.maximum(min_length, 2 * periods))
    columns = (
        doc_indices,
        root_starts - left_extensions - offsets[doc_indices],
        periods,
        lengths,
    )
    runs_by_doc = [[] for _ in documents]
    for doc_index, start, period, length in sorted(
        set(zip(*(x[run_indices].tolist() for x in columns)))
    ):
        runs_by_doc[doc_index].append((start, length, period))
    return runs_by_doc


def _find_lyndon_roots(
    ranks: np.ndarray, text_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the longest Lyndon word at each position, under both orderings.

    A Lyndon word ends where the next smaller suffix starts, which under one ordering is the next
    position. Lyndon words that reach the end of their text are skipped, since any run there also
    contains an earlier root.
    """
    is_word = np.ones(len(ranks), bool)
    is_word[text_ends] = False
    ranks_low_sentinel, ranks_high_sentinel = (
        np.where(is_word, ranks, sentinel).tolist()
        for sentinel in (-1, ranks.max() + 1)
    )
    next_smaller = list(range(1, len(ranks)))
    next_larger = next_smaller.copy()
    farthest_end = next_smaller.copy()
    for start in reversed(range(len(next_smaller))):
        end, rank = start + 1, ranks_low_sentinel[start]
        if ranks_low_sentinel[end] > rank:
            while ranks_low_sentinel[end] > rank:
                end = next_smaller[end]
            next_smaller[start] = farthest_end[start] = end
        else:
            while ranks_high_sentinel[end] < rank:
                end = next_larger[end]
            next_larger[start] = farthest_end[start] = end
    starts = np.flatnonzero(is_word)
    ends = np.concatenate(
        [starts + 1, np.fromiter(farthest_end, np.int64, len(farthest_end))[starts]]
    )
    return np.tile(starts, 2)[is_word[ends]], ends[is_word[ends]]


def _collapse_runs(words: list[bytes], runs: list[Run]) -> bytes:
    if not runs:
        return b" ".join(words)
    keep_mask = np.ones(len(words), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return b" ".join(compress(words, keep_mask.tolist()))
