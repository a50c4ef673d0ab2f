"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes the session, the previous stage's full output, and the corpus directory. All but
the last preserve the input schema. The first stage drops null, empty and letterless texts and the
second drops duplicate rows; if such rows reach a later stage, its operator's behaviour applies.
Empty input yields empty output, long texts are not truncated, and other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import byte_pairs, queries
from cohortkit.llm.decontamination import drop_leaks
from cohortkit.llm.frames import read_table, store
from cohortkit.llm.language import filter_by_language
from cohortkit.llm.near_duplicates import drop_near_duplicates
from cohortkit.llm.pseudonyms import pseudonymise_text
from cohortkit.sources.scratch import free_materialized


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labels and drop texts that match no known language.

    If ``spark.cohortkit.languages`` lists target languages, keep only texts in those languages.
    """
    return filter_by_language(
        docs, queries.train_language_model(docs), queries.get_target_languages(spark)
    )


def one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms, preserving text lengths and nulls."""
    pseudonymised = pseudonymise_text(docs["text"], queries.get_pseudonym_key(spark))
    return docs.withColumn("text", pseudonymised["text"])


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``n_tokens``. Null texts yield no tokens."""
    encoded = byte_pairs.encode(docs, queries.load_bpe_vocabulary(spark))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", known_languages),
    ("near_dedup", one_of_each_kind),
    ("decontamination", without_benchmark_leaks),
    ("pii", with_pseudonyms),
    ("byte_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    Each output is freed as soon as the next is written, so at most two copies of the texts are kept.
    """
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_docs = store(stage(spark, docs, sf_dir)), docs
        free_materialized(previous_docs)
    return docs
