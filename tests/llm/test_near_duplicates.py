"""Tests for BagMinHash signatures and near-duplicate clustering, checked against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import bag_minhash, near_duplicates
from cohortkit.llm.arrays import mix64
from cohortkit.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_text,
)
from tests.support.compare import to_multiset


def shingles(text):
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(rows):
    bags = {doc_id: shingles(text) for doc_id, text in rows if doc_id is not None}
    labels = {doc_id: doc_id for doc_id in bags}
    for a, b in combinations(bags, 2):
        small, large = sorted([bags[a], bags[b]], key=len)
        overlap = (small & large).total()
        if overlap and overlap / (small.total() + large.total() - overlap) >= 0.8:
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, labels.get(doc_id), labels.get(doc_id) == doc_id) for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [3]),
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([900, 5, 1], [300, 7, 40]),
        ([5] * 99, [6] * 99),
    ],
)
def test_register_match_rate_estimates_weighted_jaccard_similarity(first, second):
    weights = np.array([first, second])
    n_registers = 2048
    elements = np.tile(mix64(np.arange(1, len(first) + 1, dtype=np.uint64)), (2, 1))
    offsets = np.concatenate([[0], (weights > 0).sum(axis=1).cumsum()])
    bags = bag_minhash.ShingleBags(elements[weights > 0], weights[weights > 0], offsets)
    a, b = bag_minhash.compute_signatures(bags, n_registers)
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (a == b).mean() == pytest.approx(expected, abs=3.5 * 0.5 / n_registers**0.5)


def test_signatures_do_not_depend_on_batching():
    texts = ["", random_text(3, 1), random_text(500, 2), "again and " * 50]
    batch_signatures = bag_minhash.compute_signatures(
        bag_minhash.build_shingle_bags(pa.array(texts), 5), 160
    )
    for text, registers in zip(texts, batch_signatures):
        single_signature = bag_minhash.compute_signatures(
            bag_minhash.build_shingle_bags(pa.array([text]), 5), 160
        )
        assert (single_signature == registers).all()


def test_clusters_match_brute_force_on_edge_cases_chains_and_weights(spark):
    base_text = random_text(104, 1)
    phrase = random_text(10, 2) + " "
    chain = [replace_words(base_text, range(5, 5 + 12 * step, 6)) for step in range(8)]
    at_threshold = [
        random_text(24, 3),
        random_text(20, 3),
        random_text(100, 5),
        random_text(80, 5),
    ]
    same_shingles_different_counts = [phrase * 3, phrase * 20, phrase * 22]
    texts = [
        *chain,
        *at_threshold,
        *same_shingles_different_counts,
        base_text.upper(),
        "ONE",
        "one two",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *zip(random.Random(1).sample(range(100, 200), len(texts)), texts),
    ]
    assert to_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows))
    ) == to_multiset(brute_force_clusters(rows))


def test_large_buckets_lose_no_edges(shuffling_spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIVOTS_PER_BLOCK", 2)
    monkeypatch.setattr(near_duplicates, "MEMBERS_PER_SLICE", 40)
    rng = random.Random(3)
    base_text = random_text(100, 1)
    boilerplate = random_text(70, 2)
    variants = [
        replace_words(base_text, rng.sample(range(100), rng.choice([1, 2, 2])), n)
        for n in range(60)
    ]
    templated = [
        f"{boilerplate} {random_text(25, 100 + n % 70)} end{n}" for n in range(90)
    ]
    rows = list(enumerate([*variants, *templated, *[random_text(30, 3)] * 80]))
    clusters_df = cluster_near_duplicates(make_documents_df(shuffling_spark, rows))
    assert to_multiset(clusters_df) == to_multiset(brute_force_clusters(rows))


def test_chain_spanning_tasks_and_batches_forms_one_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PARTITIONS_PER_LINK_TASK", 1)
    monkeypatch.setattr(near_duplicates, "LINK_BATCHES", 1)
    session = spark.newSession()
    words = random_text(400, 6).split()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    doc_ids = random.Random(2).sample(range(1000), 40)
    rows = [
        (doc_id, " ".join(words[7 * n : 7 * n + 100]))
        for n, doc_id in enumerate(doc_ids)
    ]
    clusters_df = cluster_near_duplicates(make_documents_df(session, rows))
    assert {row.class_id for row in clusters_df.collect()} == {min(doc_ids)}


def test_keeps_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(n,) for n in (-5, 3, 4, 6, 7, 8, 2**62, None, None)]
    )


def test_id_with_conflicting_texts_does_not_drop_other_documents(shuffling_spark):
    first, second, third, fourth = sorted(random_text(40, seed) for seed in range(4))
    rows = [
        (3, first),
        (5, second),
        (5, first),
        (9, second),
        (11, fourth),
        *[(11, third)] * 30,
    ]
    docs_df = make_documents_df(shuffling_spark, rows).withColumn(
        "row", F.create_map(F.lit("a"), "doc_id")
    )
    assert to_multiset(cluster_near_duplicates(docs_df)) == to_multiset(
        [
            (3, 3, True),
            (5, 3, False),
            (5, 3, False),
            (9, 9, True),
            *[(11, 11, True)] * 31,
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(3, first), (9, second), (11, third)]
    )


def test_handles_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()
