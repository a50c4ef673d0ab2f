"""Tests for the string-kernel language classifier."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import language, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support.compare import to_multiset

# Two of the synthetic languages share most of their letters.
ALPHABETS = {
    "aa": "aeioubdfgklmnprst",
    "bb": "aeiouhjvwzlmnprst",
    "cc": "аеиоубвгдклмн",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(random_text(5 + n % 90, n, ALPHABETS["aa"]), "aa") for n in range(900)]
    rows += [
        (random_text(5 + 3 * n, n, ALPHABETS[lang]), lang)
        for n in range(30)
        for lang in ("bb", "cc")
    ]
    rows += [(None, "dd"), ("123", "dd"), ("no label", None), *[rows[0]] * 500]
    labelled_df = add_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )
    return language.fit_language_model(labelled_df, max_examples=150, n_landmarks=48)


def test_hashed_ngram_overlap_matches_string_ngram_overlap():
    def extract_string_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    texts = ["Banana bandana", "", "an ANT 🙂", "ab" * 200_000 + "xyz"]
    ngrams, offsets = language.extract_ngrams(texts)
    hashed_ngrams = [set(part) for part in np.split(ngrams, offsets[1:-1])]
    string_ngrams = list(map(extract_string_ngrams, texts))
    assert [len(a & b) for a in hashed_ngrams for b in hashed_ngrams] == [
        len(a & b) for a in string_ngrams for b in string_ngrams
    ]


def test_learns_rare_languages_despite_class_imbalance(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    labels = list(ALPHABETS) * 30
    rows = [
        (n, random_text(10 + n, 5000 + n, ALPHABETS[lang]))
        for n, lang in enumerate(labels)
    ]
    predictions_df = language.identify_languages(make_documents_df(spark, rows), model)
    assert to_multiset(predictions_df.select("doc_id", "lang_pred")) == to_multiset(
        enumerate(labels)
    )


def test_handles_edge_case_rows(odd_docs, model):
    predictions = language.identify_languages(odd_docs, model).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        -5,
        1,
        2,
        None,
    }
    assert len({row[1:] for row in predictions if row.doc_id in (4, 5)}) == 1


def test_tie_resolves_to_first_language(spark):
    tied_model = language.LanguageModel(
        ("aa", "bb"), np.ones((language.N_NGRAM_BUCKETS, 2), np.float32)
    )
    assert (
        language.identify_languages(make_documents_df(spark, [(1, "x")]), tied_model)
        .first()
        .lang_pred
        == "aa"
    )


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    texts = [
        random_text(4, 1),
        random_text(50, 2, ALPHABETS["cc"]),
        random_text(200, 3, "日本語文章漢字"),
        "1 + 2",
        None,
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert to_multiset(language.filter_by_language(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id < 2")
    )
    assert to_multiset(
        language.filter_by_language(docs_df, model, ["cc"])
    ) == to_multiset(docs_df.filter("doc_id = 1"))


def test_scores_match_dense_kernel_ridge_regression(spark):
    rows = [
        (random_text(20 + n, n, ALPHABETS[lang]), lang)
        for n in range(10)
        for lang in ALPHABETS
    ]
    unseen_texts = [
        random_text(30, 100 + n, alphabet)
        for n in range(4)
        for alphabet in ALPHABETS.values()
    ]
    ngrams, offsets = language.extract_ngrams(
        [*(text for text, _ in rows), *unseen_texts]
    )
    ngram_sets = [set(part) for part in np.split(ngrams, offsets[1:-1])]
    kernel = np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets[:30]]
            for a in ngram_sets
        ]
    )
    targets = np.array(
        [[lang == candidate for candidate in ALPHABETS] for _, lang in rows], float
    )
    dense_scores = kernel[30:] @ np.linalg.solve(
        kernel[:30] + 0.01 * np.eye(30), targets
    )

    fitted_model = language.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )
    docs_df = make_documents_df(spark, enumerate(unseen_texts))
    predictions = sorted(language.identify_languages(docs_df, fitted_model).collect())
    assert [row.score for row in predictions] == pytest.approx(
        dense_scores.max(axis=1).clip(0, 1), abs=1e-4
    )


def test_handles_more_languages_than_landmarks(spark):
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 3 * n + k) for k in range(4)) for n in range(300)
    }
    rows = [
        (random_text(12, n, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for n in range(2)
    ]
    fitted_model = language.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )
    docs_df = make_documents_df(
        spark,
        enumerate(random_text(12, 9, alphabet) for alphabet in alphabets.values()),
    )
    predictions_df = language.identify_languages(docs_df, fitted_model)
    assert to_multiset(predictions_df.select("doc_id", "lang_pred")) == to_multiset(
        enumerate(alphabets)
    )


def test_filter_drops_unseen_latin_script_languages_and_keeps_sample(spark, sample_dir):
    docs_df = queries.read_documents(spark, sample_dir)
    fitted_model = queries.train_language_model(docs_df)
    unseen_language_texts = [
        "Kesällä järven rannalla on hiljaista, ja iltaisin lämmitämme saunan koko perheelle.",
        "Wczoraj wieczorem poszliśmy z przyjaciółmi na długi spacer wzdłuż rzeki i do lasu.",
        "Watoto wanapenda kucheza mpira uwanjani kila jioni baada ya kumaliza masomo yao.",
    ]
    assert language.filter_by_language(
        make_documents_df(spark, enumerate(unseen_language_texts)), fitted_model
    ).isEmpty()
    assert language.filter_by_language(docs_df, fitted_model).count() == docs_df.count()


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = (
        queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_held_out_labels_are_excluded_from_training(spark):
    docs_df = make_documents_df(spark, ((n, random_text(20, n)) for n in range(40)))
    labelled_df = docs_df.withColumn(
        "lang", F.when(queries.is_held_out(), "secret").otherwise("open")
    )
    assert queries.train_language_model(labelled_df).languages == ("open",)


def test_handles_empty_training_set(spark, no_docs):
    empty_model = language.fit_language_model(no_docs.withColumn("lang", F.lit("aa")))
    docs_df = make_documents_df(spark, [(1, "words"), (2, "...")])
    assert language.identify_languages(no_docs, empty_model).isEmpty()
    assert to_multiset(
        language.identify_languages(docs_df, empty_model)
    ) == to_multiset([(1, "und", 0.0), (2, "und", 0.0)])
    assert to_multiset(
        language.filter_by_language(docs_df, empty_model).select("doc_id")
    ) == to_multiset([(1,)])
