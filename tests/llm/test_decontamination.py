"""Benchmark leaks found through the latent space. All items are made up for the tests."""

import random
import re
import time
from itertools import batched, islice, permutations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm import decontamination, latent_space, queries
from cohortkit.llm.decontamination import (
    LeakSearchConfig,
    lcs_length,
    drop_leaks,
    find_leaks,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_text,
    read_sample_rows,
)
from tests.llm.spaces import compute_retained_fractions
from tests.support.compare import to_multiset


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string, answer string")


@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 4)))
@settings(deadline=None, database=None, derandomize=True)
def test_lcs_length_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for word in pattern:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1 if word == text_word else max(prev_row[i + 1], row[i])
            )
    assert lcs_length(pattern, text) == row[-1]


def test_randomised_svd_captures_same_energy_as_exact_svd(spark):
    rng = random.Random(1)
    passages = [
        [rng.randrange(1, 13) + 20 * (n % 5) for _ in range(30)] for n in range(300)
    ]
    weights = np.minimum(np.arange(latent_space.N_TERMS), 1).astype(np.float32)
    passages_df = spark.createDataFrame(
        [(words, 1.0) for words in passages], "words array<long>, scale double"
    )
    basis = latent_space.right_singular_vectors(passages_df, weights, rank=5)
    matrix = np.array([np.bincount(words, minlength=100) for words in passages], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    exact_energy = (np.linalg.svd(matrix, compute_uv=False)[:5] ** 2).sum()
    assert ((matrix @ basis[:100]) ** 2).sum() > 0.999 * exact_energy


def test_fit_uses_all_passages_of_each_text(spark):
    texts = [random_text(n_words, n_words) for n_words in (0, 1, 32, 33, 100)]
    weights = np.minimum(np.arange(latent_space.N_TERMS), 1).astype(np.float32)
    texts_df = spark.createDataFrame(
        [(None, text, 1.0) for text in texts],
        "words array<long>, text string, scale double",
    )
    basis = latent_space.right_singular_vectors(texts_df, weights, rank=5)
    matrix = []
    for text in texts:
        terms = latent_space.hashes_to_terms(
            latent_space.HashedWords.of(pa.array([text])).hashes
        )
        for passage in batched(
            terms % latent_space.N_COLUMNS, 2 * latent_space.STRIP_WORDS
        ):
            counts = np.bincount(passage, minlength=latent_space.N_COLUMNS)
            matrix.append(
                counts / np.linalg.norm(counts) * (len(passage) / len(terms)) ** 0.5
            )
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:5]
    assert np.allclose(
        np.linalg.norm(matrix @ basis, axis=0), singular_values, atol=1e-3
    )


def test_fit_covers_all_items_and_full_documents(spark, fitted_spaces):
    common_text = random_text(64, 1)
    rare_words = [f"rare{n}" for n in range(40)]
    # Items far outnumber dimensions, but those without a rare word share the same term vector.
    word_orders = islice(permutations(random_text(8, 2).split()), 5000)
    items = [*map(" ".join, word_orders), *rare_words[:20]]
    texts = [
        *[common_text] * 5000,
        *(f"{common_text} {word}" for word in rare_words[20:]),
    ]
    benchmark_df = make_benchmark_df(
        spark, ((n, item, None) for n, item in enumerate(items))
    )
    find_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df)
    assert min(compute_retained_fractions(*fitted_spaces, rare_words)) > 0.99


@pytest.mark.parametrize(
    "min_table_rows, rows_per_table", [(1, 1000), (60, 100), (1000, 1000)]
)
def test_gram_product_matches_dense_computation(
    monkeypatch, min_table_rows, rows_per_table
):
    monkeypatch.setattr(latent_space, "MIN_TABLE_ROWS", min_table_rows)
    monkeypatch.setattr(latent_space, "ROWS_PER_TABLE", rows_per_table)
    rng = np.random.default_rng(3)
    n_terms = latent_space.N_TERMS
    n_columns = latent_space.N_COLUMNS
    weights = (rng.uniform(1, 9, n_terms) * rng.choice([-1, 1], n_terms)).astype(
        np.float32
    )
    weights[0] = 0
    # Oversample the edge cases: padding, terms that share a column, and the first and last columns.
    edge_case_terms = [0, 5, 5 + n_columns, n_columns, n_terms - 1]
    vocabulary = [*edge_case_terms * 30, *rng.integers(1, n_terms, 300)]
    blocks = [
        (rng.choice(vocabulary, (50, n)), rng.random(50)) for n in (32, 1, 64, 7, 32)
    ]
    dense_rows = []
    for terms, scale in (row for block in blocks for row in zip(*block)):
        unique_terms, counts = np.unique(terms, return_counts=True)
        values = counts * weights[unique_terms]
        unit_vector = values / (np.linalg.norm(values) or 1)
        dense_rows.append(
            np.bincount(unique_terms % n_columns, scale * unit_vector, n_columns)
        )
    basis = rng.standard_normal((n_columns, 6), np.float32)
    product = latent_space.times_gram_matrix(iter(blocks), weights, basis)
    assert np.allclose(
        product, np.transpose(dense_rows) @ (dense_rows @ basis), atol=1e-4
    )


def test_large_gram_product_is_faster_than_per_word_projection(spark):
    rng = np.random.default_rng(4)
    blocks = [(rng.integers(1, 200, (10_000, 32), np.int32), np.ones(10_000))] * 24
    basis = rng.standard_normal((latent_space.N_COLUMNS, 272), np.float32)
    weights = np.ones(latent_space.N_TERMS, np.float32)

    def time_gram_product(min_table_rows):
        # The library is pickled by value, so in a task the function has its own copy of the globals.
        with patch.dict(
            latent_space.times_gram_matrix.__globals__, MIN_TABLE_ROWS=min_table_rows
        ):
            start = time.thread_time()
            product = latent_space.times_gram_matrix(iter(blocks), weights, basis)
            return product, time.thread_time() - start

    # Measure inside a Spark task, where weights are unpickled and linear algebra is single-threaded.
    thresholds_rdd = spark.sparkContext.parallelize(
        [latent_space.MIN_TABLE_ROWS, 1 << 30], 1
    )
    (product, seconds), (per_word_product, per_word_seconds) = thresholds_rdd.map(
        time_gram_product
    ).collect()
    assert np.linalg.norm(product - per_word_product) < 1e-4 * np.linalg.norm(
        per_word_product
    )
    assert seconds < per_word_seconds


def test_large_fit_avoids_per_word_projection(spark, monkeypatch):
    def sum_on_driver(rows, summarise, zero, finish):
        return finish(summarise(iter(rows.toArrow().combine_chunks().to_batches())))

    monkeypatch.setattr(latent_space, "sum_over_tasks", sum_on_driver)
    monkeypatch.setattr(
        latent_space, "project", lambda *_: pytest.fail("projected word by word")
    )
    rare_words = [f"rare{n}" for n in range(5)]
    texts = [*[random_text(640, 1)] * 4000, *rare_words]
    texts_df = spark.createDataFrame(
        [(None, text, 1.0) for text in texts],
        "words array<long>, text string, scale double",
    )
    weights = np.minimum(np.arange(latent_space.N_TERMS), 1).astype(np.float32)
    assert (
        min(
            compute_retained_fractions(
                latent_space.right_singular_vectors(texts_df, weights, 32), rare_words
            )
        )
        > 0.99
    )


def test_encoded_terms_give_same_weights_and_space_as_raw_text(odd_docs):
    def fit_space(df):
        weights, n_docs = latent_space.compute_term_weights(df)
        scaled_df = df.selectExpr(
            "*", "CAST(NULL AS array<long>) AS words", "1D AS scale"
        )
        basis = latent_space.right_singular_vectors(scaled_df, weights, rank=16)
        return n_docs, weights, np.square(basis, dtype=float).sum(axis=1)

    texts_df = odd_docs.select("text").coalesce(1)
    for expected, actual in zip(
        fit_space(texts_df), fit_space(latent_space.encode_terms(texts_df))
    ):
        assert np.allclose(actual, expected, atol=1e-3)


def test_finds_items_at_chunk_boundaries_of_long_text(spark):
    chunk_size = decontamination.COMPARED_PASSAGES * latent_space.STRIP_WORDS
    items = [
        (n, " ".join(f"item{n}word{k}" for k in range(32)), None) for n in range(3)
    ]
    # The first item ends at a chunk boundary, the second spans one, and the third starts at one.
    fillers = [
        random_text(chunk_size - 32, 1),
        random_text(chunk_size - 16, 2),
        random_text(chunk_size - 16, 3),
    ]
    text = " ".join(f"{filler} {item}" for filler, (_, item, _) in zip(fillers, items))
    strict_config = LeakSearchConfig(min_cosine=0.95)
    leaks_df = find_leaks(
        make_documents_df(spark, [(1, text)]),
        make_benchmark_df(spark, items),
        strict_config,
    )
    assert to_multiset(leaks_df.select("item_id", "cosine")) == to_multiset(
        [(0, 1.0), (1, 1.0), (2, 1.0)]
    )


def test_handles_copies_paraphrases_and_edge_cases(spark):
    question = random_text(30, 21)
    long_item = random_text(400, 22)
    filler = random_text(100, 23)
    paraphrased = replace_words(question, [n for n in range(30) if n % 7 in (0, 2, 4)])
    items = [
        (1, question, "forty two"),
        (1, question, "forty two"),
        (2, long_item, None),
        (None, long_item, None),
        (3, None, None),
        (4, "", ""),
        (5, "one", None),
    ]
    texts = [
        f"{random_text(40_000, 24)} “{question.upper().replace(' ', ', ')}”",
        f"{filler} {replace_words(question, range(0, 30, 4))} {filler}",
        f"{filler} {paraphrased}: Forty-two. {filler}",
        f"{filler} {paraphrased} {filler}",
        " ".join(reversed(question.split())),
        " ".join(long_item.split()[150:260]),
    ]
    docs_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, *enumerate(texts, 100), (101, texts[1]), (None, question)],
    )
    leaks_df = find_leaks(docs_df, make_benchmark_df(spark, items))
    assert to_multiset(
        leaks_df.select("doc_id", "item_id", "has_answer")
    ) == to_multiset(
        [(100, 1, False), (101, 1, False), (102, 1, True), (None, 1, False)]
        + [(105, 2, False), (105, None, False), (3, 5, False)]
    )
    clean_df = drop_leaks(docs_df, make_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    clean_rows = [row for row in EDGE_CASE_ROWS if row != (3, "one")]
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [*clean_rows, *enumerate(texts[3:5], 103)]
    )


def test_handles_short_items_unsegmented_scripts_and_long_answers(spark):
    short_item = "Who wrote the novel Middlemarch?"
    japanese = "日本で一番高い山の名前と、その高さを答えてください。"
    question = random_text(30, 21)
    answer = random_text(300, 22)
    paraphrased = replace_words(question, [n for n in range(30) if n % 7 in (0, 2, 4)])
    items = [
        (1, short_item, None),
        (2, japanese, None),
        (3, question, answer),
        (4, "Why?", "Because"),
    ]
    snippets = [
        short_item,
        "Who wrote the long novel Middlemarch?",
        f"次の問題です{japanese}よく考えましょう",
        f"{paraphrased} {answer}",
        f"{paraphrased} {replace_words(answer, [3])}",
        "Why? Because so.",
        "Why not?",
    ]
    texts = [
        f"{random_text(90 + n, n)} {text} {random_text(90, 50 + n)}"
        for n, text in enumerate(snippets)
    ]
    # Pad the corpus so that a word with a document frequency of two counts as rare.
    texts += [random_text(20, 1000 + n) for n in range(200)]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        [(0, 1), (2, 2), (3, 3), (5, 4)]
    )


def test_paraphrase_recall_against_brute_force(spark, sample_dir):
    rng = random.Random(8)
    sources = [
        re.findall(r"[^\W_]+", text.lower()) for _, text in read_sample_rows(sample_dir)
    ]
    sources = [words for words in sources if len(set(words)) > 120]
    items = [words[40 : 60 + n % 40] for n, words in enumerate(sources)]

    def paraphrase(words):
        """Replace or drop about a quarter of the words and insert some random ones."""
        for word in words:
            random_word = rng.choice(rng.choice(sources))
            yield from rng.choices(
                [[word], [random_word], [], [word, random_word]], [65, 17, 8, 10]
            )[0]

    docs = [
        [*sources[n - 1][100:120], *paraphrase(item), *sources[n - 2][100:120]]
        for n, item in enumerate(items)
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if lcs_length(item, doc) >= LeakSearchConfig().min_overlap * len(item)
    }
    benchmark_df = make_benchmark_df(
        spark, ((n, " ".join(item), None) for n, item in enumerate(items))
    )
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(map(" ".join, docs))), benchmark_df
    )
    actual = set(leaks_df.select("doc_id", "item_id").collect())
    assert len(actual & expected) >= 0.9 * len(expected) > 300


def test_recall_when_item_count_far_exceeds_rank(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_BLOCK", 400)
    sources = [
        text.split()
        for _, text in read_sample_rows(sample_dir)
        if len(set(text.split())) > 120
    ]
    items = [
        (n, " ".join(words[40 : 55 + n % 45]), None) for n, words in enumerate(sources)
    ]
    rows = [
        (
            n,
            f"{' '.join(sources[n - 1][100:130])} {replace_words(item, [3, 11])} {random_text(20, n)}",
        )
        for n, item, _ in items
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        LeakSearchConfig(rank=64),
    )
    assert leaks_df.filter("doc_id = item_id").count() >= 0.97 * len(items) > 5 * 64


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        (n, normalise(text))
        for n, text in read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    ]
    docs = [(doc_id, normalise(text)) for doc_id, text in read_sample_rows(sample_dir)]
    expected = [
        (doc_id, n)
        for doc_id, text in docs
        for n, item in items
        if item[10:-10] in text
    ]
    assert to_multiset(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id")
    ) == to_multiset(expected)


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    assert find_leaks(
        no_docs, make_benchmark_df(spark, [(1, random_text(20, 1), None)])
    ).isEmpty()
    assert drop_leaks(odd_docs, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
