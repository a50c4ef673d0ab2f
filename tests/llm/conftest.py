"""Fixtures for the text operators."""

import os

import pytest

from cohortkit.llm import latent_space
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the vocabularies"
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def fitted_spaces(monkeypatch):
    """Capture the basis of each latent space fitted during the test."""
    original_fit = latent_space.right_singular_vectors
    bases = []

    def fit_and_record(*args):
        bases.append(original_fit(*args))
        return bases[-1]

    monkeypatch.setattr(latent_space, "right_singular_vectors", fit_and_record)
    return bases
