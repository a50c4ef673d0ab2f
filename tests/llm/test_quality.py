"""Tests for the quality rule ledger, filtering policies and rule ablations."""

import random
import re
from collections import Counter

import duckdb
import pytest

from cohortkit.llm import quality, queries, sql
from cohortkit.llm.__main__ import main
from cohortkit.llm.quality import Policy, Rule
from cohortkit.llm.queries import quality_ablations
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support.compare import to_multiset
from tests.support.plans import get_executed_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_reference_metrics(doc_id, text):
    text = text or ""
    words = re.findall(quality.WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab#é🙂  \n\r\x0b\xa0", k=n)) for n in range(200)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "a a a", "a a a a", "ab c d a bc d", "x\nx\r\nx"], 100),
    ]
    ledger_df = quality.build_ledger(make_documents_df(spark, rows))
    assert to_multiset(ledger_df.select(BASE_COLUMNS)) == to_multiset(
        compute_reference_metrics(*row) for row in rows
    )


def test_sample_matches_sql_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        assert to_multiset(verdicts_df) == to_multiset(
            connection.sql(sql.QUALITY_VERDICTS).fetchall()
        )
    kept_by_id = dict(
        verdicts_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    matches = [
        kept_by_id[doc_id] == label for doc_id, label in labels if doc_id in kept_by_id
    ]
    assert sum(matches) > 0.95 * len(matches)


def test_policies_and_ablations_read_only_the_ledger(spark):
    clean_text = random_text(60, 1)
    uppercase_text, symbol_text = clean_text.upper(), clean_text.replace(" ", "# ")
    texts = [
        clean_text,
        uppercase_text,
        symbol_text,
        symbol_text.upper(),
        "too short",
        None,
    ]
    ledger_df = quality.build_ledger(make_documents_df(spark, enumerate(texts)))

    def get_kept_ids(policy):
        return sorted(
            row.doc_id
            for row in quality.apply_policy(ledger_df, policy).collect()
            if row.kept
        )

    assert get_kept_ids(quality.BASE_POLICY) == [0, 1, 2, 3]
    assert get_kept_ids(quality.CURRENT_POLICY) == [0]
    assert get_kept_ids(
        Policy(3, ("too_few_words",), ("symbols", "shouting"), tolerance=1)
    ) == [0, 1, 2]
    report_df = quality.compute_ablations(ledger_df).filter(
        "policy_version = 2 AND n_failed > 0"
    )
    assert to_multiset(report_df.drop("policy_version")) == to_multiset(
        [
            ("too_few_words", 1, 2, 2, 2, 1, 1),
            ("symbols", 1, 2, 1, 60, 32, 32 + 1024),
            ("shouting", 1, 2, 1, 60, 1024, 32 + 1024),
        ]
    )


def test_sample_ablations_match_reapplying_policy_without_each_rule(spark, sample_dir):
    ledger_rows = quality.build_ledger(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).collect()
    failures_per_doc = [
        {x.name for x in quality.RULES if row.failures >> x.bit & 1}
        for row in ledger_rows
    ]

    def count_kept(policy, excluded_rule=None):
        strict = set(policy.strict) - {excluded_rule}
        lenient = set(policy.lenient) - {excluded_rule}
        return sum(
            not failed & strict and len(failed & lenient) <= policy.tolerance
            for failed in failures_per_doc
        )

    report_df = quality_ablations(spark, sample_dir)
    assert to_multiset(
        report_df.select("policy_version", "rule", "n_kept", "n_regained")
    ) == to_multiset(
        (
            policy.version,
            rule,
            count_kept(policy),
            count_kept(policy, rule) - count_kept(policy),
        )
        for policy in (quality.BASE_POLICY, quality.CURRENT_POLICY)
        for rule in policy.strict + policy.lenient
    )


def test_cli_saves_verdicts(spark, tmp_path):
    make_documents_df(spark, [(1, random_text(60, 1))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "verdicts")
    main(
        ["quality_verdicts", "--corpus-dir", str(tmp_path), "--save", output_path],
        spark,
    )
    assert spark.read.parquet(output_path).first().kept


def test_empty_input_returns_empty_results(no_docs):
    ledger_df = quality.build_ledger(no_docs)
    assert quality.apply_policy(ledger_df).isEmpty()
    assert quality.compute_ablations(ledger_df).isEmpty()


def test_rejects_duplicate_rule_bits_and_unknown_rules(no_docs):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_ledger(no_docs, [Rule(1, "a", "true"), Rule(1, "b", "true")])
    with pytest.raises(ValueError, match="no such rules"):
        quality.build_rule_mask(["misspelled"])


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        quality.compute_metrics(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
