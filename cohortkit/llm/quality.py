"""Rule-based quality filtering: compute document metrics once, then apply any policy to them.

The ledger table stores each document's metrics and a bitmask of failed rules. A policy is a
versioned set of rules, so applying one or running a per-rule ablation does not rescan the text.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.frames import let, store, select_texts
from cohortkit.operators.reshape import make_struct, stack_structs

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class Rule:
    """A quality rule whose failure condition is a SQL predicate over the metric columns.

    Its ``bit`` must never change, so that existing ledgers stay valid.
    """

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "too_many_words", "n_words > 100000"),
    Rule(3, "short_words", "word_chars < 3 * n_words"),
    Rule(4, "long_words", "word_chars > 10 * n_words"),
    Rule(5, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(6, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(7, "bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "ellipsis_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(9, "few_letters", "100 * n_non_letters > 40 * word_chars"),
    Rule(10, "shouting", "100 * n_capitals > 50 * (word_chars - n_non_letters)"),
)


@dataclass(frozen=True)
class Policy:
    """Reject documents failing any ``strict`` rule or more than ``tolerance`` ``lenient`` rules."""

    version: int
    strict: tuple[str, ...]
    lenient: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failures: Column, rules: Sequence[Rule] = RULES) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        passes_strict = failures.bitwiseAND(build_rule_mask(self.strict, rules)) == 0
        n_lenient_failures = F.bit_count(
            failures.bitwiseAND(build_rule_mask(self.lenient, rules))
        )
        return passes_strict & (n_lenient_failures <= self.tolerance)


BASE_POLICY = Policy(1, strict=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    strict=(
        *BASE_POLICY.strict,
        "short_words",
        "long_words",
        "symbols",
        "few_letters",
        "shouting",
    ),
    lenient=("too_many_words", "repeated_lines", "bullet_lines", "ellipsis_lines"),
    tolerance=1,
)


def build_rule_mask(names: Collection[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    if unknown := set(names) - set(bit_by_name):
        raise ValueError(f"no such rules: {sorted(unknown)}")
    return sum(1 << bit_by_name[name] for name in set(names))


def build_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Materialise ``doc_id``, the metrics and the ``failures`` bitmask for each input row.

    Runs in a single scan with no shuffle. Null or empty text gets all-zero metrics and fails
    ``too_few_words``, and long text is processed in full. Duplicate rows and null ids get no
    special handling. Empty input produces an empty ledger.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    failure_bits = (
        F.when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    failures = reduce(
        lambda acc, x: acc.bitwiseOR(x), failure_bits, F.lit(0).cast("long")
    )
    return store(compute_metrics(docs).withColumn("failures", failures))


def apply_policy(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the ledger."""
    is_kept = policy.keeps(F.col("failures"), rules)
    return ledger.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def compute_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Count, per policy and rule, the documents that fail it and those recovered by disabling it.

    ``always_with`` is the bitmask of rules failed by every document that fails this rule, and
    ``ever_with`` of those failed by at least one. All statistics are computed from totals
    pre-aggregated by failure bitmask. An empty ledger produces no rows.
    """
    mask_totals_df = ledger.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failures = F.col("failures")
    ablations = (
        make_struct(
            policy_version=policy.version,
            rule=name,
            failed=failures.bitwiseAND(build_rule_mask([name], rules)) != 0,
            kept=policy.keeps(failures, rules),
            kept_without=policy.keeps(
                failures.bitwiseAND(~build_rule_mask([name], rules)), rules
            ),
        )
        for policy in policies
        for name in policy.strict + policy.lenient
    )
    is_failed = F.col("failed")
    is_recovered = F.col("kept_without") & ~F.col("kept")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        stack_structs(mask_totals_df, mask_totals_df.columns, ablations)
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("n_docs", F.col("kept")).alias("n_kept"),
            sum_if("n_docs", is_failed).alias("n_failed"),
            sum_if("n_docs", is_recovered).alias("n_regained"),
            sum_if("n_words", is_recovered).alias("words_regained"),
            F.bit_and(F.when(is_failed, failures)).alias("always_with"),
            F.bit_or(F.when(is_failed, failures)).alias("ever_with"),
        )
    )


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metric columns available to rules. Blank lines are not counted."""
    text = F.col("text")
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Unpacking a struct with a generator keeps the optimiser from computing it once per field.
    metrics_df = stack_structs(select_texts(docs), ["*"], [let(words, _word_counts)])
    metrics_df = stack_structs(
        metrics_df, ["*"], [let(lines, _line_counts)]
    ).withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
    )
    return metrics_df.select(
        *(F.col(name).cast("long") for name in metrics_df.drop("text").columns)
    )


def _word_counts(words: Column) -> Column:
    return make_struct(
        n_words=F.size(words),
        word_chars=F.length(F.concat_ws("", words)),
        n_repeat_words=F.when(
            F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
    )


def _line_counts(lines: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    return make_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_bullet_lines=count_matching_lines(r"\A\s*+[-*•‣◦]\s"),
        n_ellipsis_lines=F.size(F.filter(lines, ends_with_ellipsis)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as integer keys, with a truncated hash in the high bits and the
    position in the low bits. Only the few with a duplicate hash are then sorted and compared as
    strings, so the count is exact despite hash collisions.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(POSITION_MASK).cast("int")
        return make_struct(
            window=F.concat_ws(" ", *get_ngram(position)), position=position
        )

    positions = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    keys = F.transform(
        positions,
        lambda pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos),
    )
    candidates = _filter_shared_prefixes(keys, lambda key: F.shiftright(key, 32))
    duplicates = _filter_shared_prefixes(
        F.transform(candidates, decode_key), lambda ngram: ngram["window"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(
            ngram["position"], ngram["position"] + WINDOW_WORDS - 1
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_shared_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values that share a prefix with another value. It must be the leading sort key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_prefix(value: Column, index: Column) -> Column:
            prev_prefix, next_prefix = (
                get_prefix(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (get_prefix(value) == prev_prefix) | (
                get_prefix(value) == next_prefix
            )

        return F.filter(sorted_values, has_duplicate_prefix)

    return let(F.sort_array(values), filter_sorted)
