"""Split texts into overlapping pieces so that identical windows get the same anchor.

A window is a fixed-length substring. Its anchor is a substring of over half that length, selected
from the window's content alone, so adjacent windows usually share an anchor (Groot Koerkamp and
Pibiri, "The mod-minimizer", 2024). A piece is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortkit.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    sliding_uint64,
    flatten_strings,
    hash_stretches,
    runs,
)

SEED_BYTES = 8
# Number of windows processed per chunk, which bounds both memory use and piece length.
STRIDE = 1 << 15


class Pieces(NamedTuple):
    """Per-piece arrays: row index, start byte offset, window count, anchor hash, content hash."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def split_into_pieces(texts: pa.Array, window: int) -> Pieces:
    """Split the texts into pieces that cover every window exactly once."""
    data, offsets = flatten_strings(texts)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window + 1, STRIDE):
        run_starts, hashes = _find_anchor_runs(
            data[start : start + STRIDE + window - 1], window
        )
        starts.append(run_starts + start)
        anchors.append(hashes)
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    past_last_window = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = distinct(np.concatenate([starts, offsets, past_last_window]))
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < past_last_window[row]
    row = row[in_bounds]
    start = boundaries[:-1][in_bounds]
    n_windows = np.diff(boundaries)[in_bounds]
    anchor_hash = anchors[np.searchsorted(starts, start, "right") - 1]
    content_hash = hash_stretches(data, start, n_windows + window - 1)
    return Pieces(row, start - offsets[row], n_windows, anchor_hash, content_hash)


def _find_anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices at which the anchor changes, and the hashes of those anchors."""
    n_seeds = window - SEED_BYTES + 1
    n_anchor_offsets = (n_seeds + 1) // 2
    seeds = sliding_uint64(data)[: len(data) - SEED_BYTES + 1] * GOLDEN_GAMMA
    # Pack the position into the low bits, so the sliding minimum breaks ties by leftmost seed.
    min_keys = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    covered = 1
    while covered < n_seeds:
        step = min(covered, n_seeds - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    seed_pos = min_keys.astype(np.int32)
    needs_wrap = seed_pos - np.arange(len(min_keys), dtype=np.int32) >= n_anchor_offsets
    anchor_pos = seed_pos - needs_wrap * np.int32(n_anchor_offsets)
    pos_changes, _ = runs(anchor_pos)
    hashes = hash_stretches(
        data,
        anchor_pos[pos_changes],
        np.full(len(pos_changes), window - n_anchor_offsets + 1),
    )
    hash_changes, _ = runs(hashes)
    return pos_changes[hash_changes], hashes[hash_changes]
