"""Find the positions in a text that share a prefix of a given length, using its suffix array.

The longest common prefix (LCP) array is derived from the Burrows-Wheeler transform (BWT) in order
of increasing length (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform", 2013), and the search stops at the requested length.
Texts are treated as cyclic.
"""

from __future__ import annotations

import numpy as np

from cohortkit.llm.arrays import lengths_to_parent_indices

LOW_32_MASK = 2**32 - 1


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes."""
    n = len(text)
    rank = np.zeros(n, np.int64)
    for shift in range(4):
        rank = rank << 8 | np.roll(text, -shift)
    keys = np.sort((rank - 2**31) << 32 | np.arange(n))
    suffix_array = keys & LOW_32_MASK
    keys = keys >> 32
    # Re-sort only the rows that are still tied with a neighbour.
    tied, sorted_depth = np.arange(n), 4
    while len(tied) and sorted_depth < depth:
        is_first = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_first[:-1])
        tied = tied[~(is_first[:-1] & is_first[1:])]
        positions = suffix_array[tied]
        keys = rank[positions] << 32 | rank.take(positions + sorted_depth, mode="wrap")
        # The keys contain presorted runs, which the stable sort exploits.
        key_order = np.argsort(keys, kind="stable")
        suffix_array[tied], keys = positions[key_order], keys[key_order]
        sorted_depth *= 2
    return suffix_array


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each suffix with the previous one, capped at ``limit``.

    Rows that share a prefix form an interval. Extending all intervals of a level backwards by each
    preceding byte gives the intervals of the next level. When an interval is the first to end at a
    row boundary, the LCP at that boundary equals the level; only those intervals are expanded
    further. Boundaries that are never reached have an LCP of at least ``limit``.
    """
    n = len(bwt)
    byte_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(n, np.int32)
    lf_mapping[byte_order] = np.arange(n)
    same_byte = np.diff(bwt[byte_order]) == 0
    earlier = byte_order[:-1][same_byte]
    later = byte_order[1:][same_byte]
    prev_occurrence = np.full(n, -1, np.int32)
    next_occurrence = np.full(n, n, np.int32)
    prev_occurrence[later], next_occurrence[earlier] = earlier, later

    lcp = np.full(n + 1, limit, np.int32)
    lcp[0] = 0
    lows = np.array([0], np.int32)
    highs = np.array([n], np.int32)
    for level in range(limit):
        sizes = highs - lows
        interval_idx = lengths_to_parent_indices(sizes)
        rows = (highs - np.cumsum(sizes)).take(interval_idx) + np.arange(
            len(interval_idx)
        )
        # A byte's first and last occurrences in an interval bound the backward extension by it.
        first_rows = rows.compress(prev_occurrence.take(rows) < lows.take(interval_idx))
        last_rows = rows.compress(
            next_occurrence.take(rows) >= highs.take(interval_idx)
        )
        lows = np.sort(lf_mapping.take(first_rows))
        highs = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = np.flatnonzero(lcp.take(highs) == limit)
        if not len(unvisited):
            break
        lows = lows.take(unvisited)
        highs = highs.take(unvisited)
        lcp.put(highs, level)
    return lcp[:-1]


def min_by_prefix(text: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """For each position, return the minimum value over positions with the same ``length``-byte prefix."""
    suffix_array = sort_suffixes(text, length)
    starts = np.flatnonzero(compute_lcp_array(text[suffix_array - 1], length) < length)
    group_mins = np.minimum.reduceat(values[suffix_array], starts)
    result = np.empty_like(values)
    result[suffix_array] = np.repeat(group_mins, np.diff(starts, append=len(text)))
    return result
