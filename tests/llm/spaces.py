"""Helpers for inspecting a fitted latent space."""

import numpy as np
import pyarrow as pa

from cohortkit.llm.latent_space import N_COLUMNS, HashedWords, hashes_to_terms


def compute_retained_fractions(basis: np.ndarray, words: list[str]) -> np.ndarray:
    """Return the squared norm of each word's projection onto the basis, from 0 to 1."""
    columns = hashes_to_terms(HashedWords.of(pa.array(words)).hashes) % N_COLUMNS
    return (basis[columns].astype(float) ** 2).sum(axis=1)
