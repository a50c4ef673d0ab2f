"""Entry points that run each text operator on a corpus directory with default settings.

The directory contains the Parquet tables ``documents``, ``pages``, ``conversations`` and
``benchmark``. Tokenizer files are read from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import byte_pairs, language, quality
from cohortkit.llm.chat_format import format_chats, parse_message_parts
from cohortkit.llm.conversation_repair import repair_conversations
from cohortkit.llm.decontamination import find_leaks
from cohortkit.llm.frames import read_table, repartition_if_small
from cohortkit.llm.html_extraction import extract_main_text
from cohortkit.llm.near_duplicates import cluster_near_duplicates
from cohortkit.llm.periodic_runs import find_periodic_runs
from cohortkit.llm.pseudonyms import pseudonymise
from cohortkit.llm.repeated_spans import remove_repeated_spans
from cohortkit.llm.token_counts import count_tokens
from cohortkit.llm.url_lists import apply_blocklists

CONTEXT_TOKENS = 2048
PSEUDONYM_KEY_CONF = "spark.cohortkit.pseudonyms.secret"
LANGUAGES_CONF = "spark.cohortkit.languages"
DEMO_KEY = "public demonstration key"


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and base and current policy results."""
    ledger = quality.apply_policy(
        quality.build_ledger(read_documents(spark, corpus_dir))
    )
    results_df = ledger.withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(F.col("failures"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failures", "policy_version"
    )


def quality_ablations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the documents and words that disabling each rule of each policy would recover."""
    return quality.compute_ablations(
        quality.build_ledger(read_documents(spark, corpus_dir))
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return cluster_near_duplicates(read_documents(spark, corpus_dir))


def judged_captures(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check each page against the ``url_lists`` entries active at its ``fetched_at`` time."""
    pages, entries = (
        read_table(spark, corpus_dir, name) for name in ("pages", "url_lists")
    )
    return apply_blocklists(pages, entries)


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(
        repartition_if_small(read_table(spark, corpus_dir, "pages"), "page_id")
    )
    text = F.array_join("blocks", " ")
    n_chars = F.length(text).cast("long")
    return extracted_df.select(
        "page_id", "url", text.alias("text"), n_chars.alias("n_chars")
    )


def pseudonymised_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and count the replacements per type."""
    return pseudonymise(read_documents(spark, corpus_dir), get_pseudonym_key(spark))


def repeated_span_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents; return removal counts and a digest of the rest."""
    deduplicated_df = remove_repeated_spans(read_documents(spark, corpus_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_documents(spark, corpus_dir)
    predictions_df = language.identify_languages(docs, train_language_model(docs))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def byte_pair_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = load_bpe_vocabulary(spark, tokenizer_dir)
    encoded_df = byte_pairs.encode(read_documents(spark, corpus_dir), vocabulary)
    return byte_pairs.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    counts_df = count_tokens(read_documents(spark, corpus_dir), path)
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the match evidence."""
    return find_leaks(
        read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )


def formatted_chats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Format each conversation as training text, with its loss mask and attachments."""
    return format_chats(parse_message_parts(read_conversations(spark, corpus_dir)))


def repaired_turns(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits to make speakers alternate."""
    return repair_conversations(read_conversations(spark, corpus_dir)).turns.drop(
        "conversation"
    )


def periodic_runs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's consecutive repeats and its text with the repeats removed."""
    return find_periodic_runs(read_documents(spark, corpus_dir))


def read_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the chat turns from the ``conversations`` table."""
    return read_table(spark, corpus_dir, "conversations")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it by ``doc_id`` if it is small."""
    return repartition_if_small(read_table(spark, corpus_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on the documents that are not held out."""
    return language.fit_language_model(docs.filter(~is_held_out()))


def get_target_languages(spark: SparkSession) -> list[str] | None:
    """Parse the comma-separated languages in the session config; return None if there are none."""
    return spark.conf.get(LANGUAGES_CONF, "").replace(",", " ").split() or None


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the configured pseudonymisation key, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return key or DEMO_KEY


def load_bpe_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> byte_pairs.Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary."""
    path = _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    return byte_pairs.Vocabulary.read(spark, path)


def _resolve_tokenizer_path(directory: str | None, filename: str) -> str:
    """Return a tokenizer file's URI. A directory without a scheme is local to the driver."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "pass tokenizer_dir or set the environment variable TOKENIZER_DIR"
        )
    return (
        f"{directory}/{filename}"
        if ":/" in directory
        else f"file://{os.path.abspath(directory)}/{filename}"
    )
