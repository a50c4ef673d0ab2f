"""The five stages, one by one and together. The phone number is made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm import byte_pairs, queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_text,
)
from tests.llm.spaces import compute_retained_fractions
from tests.support.compare import to_multiset

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can undo")

ITEM = random_text(30, 31)
PHONE = "+1 (212) 555-0142"
CLEAN_DOCS = {n: random_text(150, 1000 + n) for n in range(20)}
ROWS = {
    **CLEAN_DOCS,
    20: None,
    21: "12 34 ...",
    22: CLEAN_DOCS[3],
    23: replace_words(CLEAN_DOCS[4], [70]),
    24: f"{random_text(100, 32)} {ITEM} {random_text(100, 33)}",
    25: f"{random_text(100, 34)} {PHONE}",
}
EDGE_CASE_IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents_df(spark, ROWS.items()).withColumn("lang", F.lit("aa"))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    encoded = corpus_pipeline.run(spark, corpus_dir)
    decoded = byte_pairs.decode(encoded, queries.load_bpe_vocabulary(spark)).collect()
    texts = {row.doc_id: row.decoded.decode() for row in decoded}
    pseudonymised = texts.pop(25)
    assert texts == CLEAN_DOCS
    assert (
        pseudonymised.startswith(f"{random_text(100, 34)} +1 (")
        and PHONE not in pseudonymised
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 4, 4, 5, 6, 7, 8, 2**62, None]),
        ("near_dedup", [-5, 3, 4, 6, 7, 8, 2**62, None, None]),
        ("decontamination", EDGE_CASE_IDS),
        ("pii", EDGE_CASE_IDS),
        ("byte_bpe", EDGE_CASE_IDS),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, odd_docs, name, expected
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    result = stage(spark, docs, corpus_dir)
    assert to_multiset(result.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in expected
    )
    assert name == "byte_bpe" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()


def test_decontamination_stage_fits_on_all_documents(spark, corpus_dir, fitted_spaces):
    common_text = random_text(64, 1)
    rare_words = [f"rare{n}" for n in range(20)]
    texts = [*[common_text] * 5000, *(f"{common_text} {word}" for word in rare_words)]
    stage = dict(corpus_pipeline.STAGES)["decontamination"]
    result = stage(
        spark, make_documents_df(spark, enumerate([*texts, ITEM])), corpus_dir
    )
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(enumerate(texts))
    assert min(compute_retained_fractions(*fitted_spaces, rare_words)) > 0.99


def test_language_stage_classifies_edge_cases_and_keeps_target_languages(
    spark, corpus_dir
):
    session = spark.newSession()
    stage = dict(corpus_pipeline.STAGES)["language_id"]
    cyrillic = [(100 + n, random_text(60, n, "аеиоубвгдклмн")) for n in range(10)]
    label = F.when(F.col("doc_id").between(100, 109), "cc").otherwise("aa")
    docs = make_documents_df(session, [*EDGE_CASE_ROWS, *cyrillic]).withColumn(
        "lang", label
    )
    retained_ids = {row.doc_id for row in stage(session, docs, corpus_dir).collect()}
    assert retained_ids >= {4, 5, 7, *dict(cyrillic)} and not retained_ids & {-5, 1, 2}
    session.conf.set(queries.LANGUAGES_CONF, "cc, dd")
    assert to_multiset(
        stage(session, docs, corpus_dir).select("doc_id", "text")
    ) == to_multiset(cyrillic)
