"""BagMinHash signatures for bags of word shingles (Ertl, "BagMinHash", KDD 2018).

Two signatures match in a register with probability equal to the weighted Jaccard similarity of the
bags: the sum of the per-shingle minimum counts divided by the sum of the maximum counts.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortkit.llm.arrays import (
    GOLDEN_GAMMA,
    hash_words,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)

WHITESPACE = b" \t\n\v\f\r"


class ShingleBags(NamedTuple):
    """Concatenated bags: distinct shingle hashes, their counts, and the offsets of each bag."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the bags into sets with one hash per shingle occurrence, plus their offsets.

        The Jaccard similarity of the sets equals the weighted Jaccard similarity of the bags.
        """
        occurrence = ranges(0, self.weights).astype(np.uint64)
        members = np.repeat(self.shingles, self.weights) + occurrence * GOLDEN_GAMMA
        return members, lengths_to_offsets(self.weights)[self.offsets]


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Build a bag of word shingles per text. Texts with too few words are padded to one shingle."""
    word_hashes, offsets = hash_words(texts, WHITESPACE)
    n_words = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, shingle_size))
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = word_hashes
    shingles = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        shingles = (shingles + padded[shift : shift + len(shingles)]) * GOLDEN_GAMMA
    n_shingles = np.diff(padded_offsets) - shingle_size + 1
    shingles = mix64(shingles[ranges(padded_offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_first[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_first)
    weights = np.diff(run_starts, append=len(shingles))
    return ShingleBags(
        shingles[run_starts], weights, np.searchsorted(run_starts, offsets)
    )


def compute_signatures(bags: ShingleBags, n_registers: int) -> np.ndarray:
    """Compute the BagMinHash signatures, as one row of registers per bag.

    Every shingle has a unit-rate Poisson process for each weight level 1, 2, 3 and so on. Each
    point is assigned to a random register, which keeps the minimum arrival time over all levels up
    to the shingle's weight. Levels are grouped into octaves (1, 2, 3 to 4, 5 to 8, ...). Each
    octave is sampled as one process, whose points are assigned to a level by random bisection, so
    the number of processes is logarithmic in the weight. Processes are simulated only up to a time
    horizon by which all registers are likely filled, and the horizon is extended for bags that
    still have an empty register. Most processes never reach their first point.
    """
    bag_idx = lengths_to_parent_indices(np.diff(bags.offsets))
    n_octaves = np.frexp(bags.weights - 1)[1] + 1
    shingle_idx = lengths_to_parent_indices(n_octaves)
    octave = ranges(0, n_octaves)
    bag_idx = bag_idx[shingle_idx]
    weight = bags.weights[shingle_idx]
    levels_below = (1 << octave) >> 1
    n_levels = np.maximum(levels_below, 1)
    rng_state = mix64(
        bags.shingles[shingle_idx] + octave.astype(np.uint64) + GOLDEN_GAMMA
    )
    arrival_time = _bits_to_exponential(rng_state) / n_levels

    total_weight = np.add.reduceat(bags.weights, bags.offsets[:-1])
    horizon = n_registers * (np.log(n_registers) + 2) / total_weight
    min_times = np.full((len(total_weight), n_registers), np.inf)
    while horizon.any():
        active = np.flatnonzero(arrival_time < horizon[bag_idx])
        while len(active):
            random_bits = mix64(rng_state[active] + GOLDEN_GAMMA)
            level_offset = (random_bits >> 32).astype(np.int64) & (n_levels[active] - 1)
            accepted = levels_below[active] + level_offset < weight[active]
            register = ((random_bits & 0xFFFFFFFF) * n_registers >> 32).astype(np.int64)
            flat_idx = bag_idx[active] * n_registers + register
            np.minimum.at(
                min_times.reshape(-1),
                flat_idx[accepted],
                arrival_time[active[accepted]],
            )
            rng_state[active] = mix64(random_bits + GOLDEN_GAMMA)
            arrival_time[active] += (
                _bits_to_exponential(rng_state[active]) / n_levels[active]
            )
            active = active[arrival_time[active] < horizon[bag_idx[active]]]
        horizon = np.where(np.isinf(min_times).any(axis=1), 1.5 * horizon, 0)
    # Round to float32 to drop the low-order bits, where np.log may differ between machines.
    return min_times.astype(np.float32).view(np.uint32)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH key per signature and band of registers."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for column in np.moveaxis(bands, 2, 0):
        keys = mix64(keys * GOLDEN_GAMMA + column)
    return keys


def _bits_to_exponential(bits: np.ndarray) -> np.ndarray:
    return -np.log(((bits >> 12) + 0.5) * 2.0**-52)
