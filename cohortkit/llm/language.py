"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended spectrum presence kernel: the number of character n-grams, up to a maximum
length, that two texts share, normalized so that self-similarity is 1. The Nyström method restricts
the regression to the span of a few landmark texts. Classification is one-vs-rest, and the language
with the highest output is predicted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.arrays import Batches, slice_batches, distinct
from cohortkit.llm.frames import broadcasting, store, sum_over_tasks, select_texts

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
PLAIN_WORD_PATTERN = r"\b[\p{L}\p{M}]+\b"
MAX_NGRAM_LENGTH = 4
# N-gram hash width. The other 14 bits of a 32-bit key hold the text's index within its batch.
NGRAM_HASH_BITS = 18
N_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
BATCH_BYTES = 1 << 16
# Odd multipliers for hashing: 2^32 divided by the golden ratio, and one from MurmurHash3.
ROLL = np.uint32(0x9E3779B1)
SCATTER = np.uint32(0x85EBCA6B)
EXAMPLES_PER_TASK = 500


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one weight per n-gram and language.

    The kernel is an inner product, so the landmarks and their coefficients are premultiplied into
    ``weights``, and scoring a batch takes one matrix product instead of two. ``rows`` maps each
    n-gram to its row of ``weights``; n-grams absent from all landmarks share one row. ``seen`` is a
    mask of the same shape marking the n-grams in each language's landmarks (all by default).
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    rows: np.ndarray = field(default_factory=lambda: np.arange(N_NGRAM_BUCKETS))
    seen: np.ndarray | bool = True


def fit_language_model(
    labelled_df: DataFrame,
    max_examples: int = 4000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with no label or no letters.

    Samples at most ``max_examples`` distinct, untruncated texts by hash, balanced across languages
    where possible. Raises ``ValueError`` if there are more languages than ``max_examples``. Every
    language gets a landmark, even if that exceeds ``n_landmarks``. If there is no usable text, the
    model has no languages.
    """
    examples = _sample_examples(labelled_df, max_examples)
    languages = tuple(
        sorted(row.lang for row in examples.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), np.zeros((N_NGRAM_BUCKETS, 0), np.float32))
    landmark_df = examples.orderBy("number", "lang").limit(
        max(n_landmarks, len(languages))
    )
    landmark_rows = landmark_df.mapInArrow(
        _extract_ngram_sets, "lang string, grams binary"
    ).collect()
    landmarks = [np.frombuffer(row.grams, np.uint32) for row in landmark_rows]
    m = len(landmarks)

    def accumulate_normal_equations(batches: Batches) -> np.ndarray:
        kernel = _Kernel(landmarks_bc.value)
        total = np.zeros((m, m + len(languages)))
        for batch in slice_batches(batches, BATCH_BYTES):
            ngrams, offsets = extract_ngrams(batch["text"].to_pylist())
            similarities = kernel.rows(np.split(ngrams, offsets[1:-1]))
            targets = np.array(batch["lang"].to_pylist())[:, None] == np.array(
                languages
            )
            total += similarities.T @ np.hstack([similarities, targets])
        return total

    partitioned_df = examples.repartition(
        max(1, max_examples // EXAMPLES_PER_TASK), "number"
    )
    with broadcasting(labelled_df.sparkSession, landmarks) as landmarks_bc:
        sums = sum_over_tasks(
            partitioned_df,
            accumulate_normal_equations,
            np.zeros((m, m + len(languages))),
        )
    kernel = _Kernel(landmarks)
    coefficients = np.linalg.lstsq(
        sums[:, :m] + ridge * kernel.rows(landmarks), sums[:, m:]
    )[0]
    is_used = kernel.bits.any(axis=1)
    ngram_to_row = np.cumsum(is_used, dtype=np.int32) * is_used
    weights = np.zeros((ngram_to_row.max() + 1, len(languages)), np.float32)
    seen = np.zeros(weights.shape, bool)
    for row, ngrams, coefficient in zip(
        landmark_rows, landmarks, coefficients / kernel.norms[:, None]
    ):
        weights[ngram_to_row[ngrams]] += coefficient
        seen[ngram_to_row[ngrams], languages.index(row.lang)] = True
    return LanguageModel(languages, weights, ngram_to_row, seen)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each row of ``docs``.

    Predictions use the full text and no other column; ties go to the language that sorts first.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Duplicate rows and null ids are preserved, and empty input gives empty output.
    """
    predictions = select_texts(docs).select(
        "doc_id", _make_predictor(model)("text").alias("guess")
    )
    return predictions.select("doc_id", "guess.lang_pred", "guess.score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
    confident_score: float = 0.5,
    min_familiarity: float = 0.55,
) -> DataFrame:
    """Keep the rows of ``docs`` written in ``languages`` (by default, any in the model).

    Texts without letters or scoring below ``min_score`` are dropped. A text scoring below
    ``confident_score`` may just be short, or may be in another language with the same script, so it
    is kept only if its familiarity reaches ``min_familiarity``. Familiarity is the fraction of the
    text's n-grams, excluding numbers and codes, seen in the predicted language. If the text has
    more n-grams than were seen for that language, the seen count is the denominator instead. If the
    model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    prediction = _make_predictor(model, confident_score)(F.coalesce("text", F.lit("")))
    is_allowed = prediction["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    threshold = F.when(
        prediction["familiarity"] >= min_familiarity, min_score
    ).otherwise(confident_score)
    return docs.filter(is_allowed & (prediction["score"] >= threshold))


def extract_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes as a flat array with per-text offsets.

    Texts are lowercased and padded with spaces. Long inputs are processed in overlapping chunks.
    """
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << NGRAM_HASH_BITS
    char_prefixes = np.repeat(row_prefixes[:-1], [len(text) for text in padded])
    keys = np.zeros(0, np.uint32)
    for start in range(0, len(code_points), 4 * BATCH_BYTES):
        chunk = slice(start, start + 4 * BATCH_BYTES + MAX_NGRAM_LENGTH - 1)
        chars = code_points[chunk]
        prefixes = char_prefixes[chunk]
        key_arrays = [keys]
        hashes = np.ones(len(chars) + 1, np.uint32)
        for shift in range(min(MAX_NGRAM_LENGTH, len(chars))):
            hashes = hashes[:-1] * ROLL + chars[shift:]
            ngrams = (hashes ^ hashes >> 15) * SCATTER >> 32 - NGRAM_HASH_BITS
            key_arrays.append(
                (ngrams | prefixes[shift:])[prefixes[shift:] == prefixes[: len(ngrams)]]
            )
        keys = distinct(np.concatenate(key_arrays))
    return keys & N_NGRAM_BUCKETS - 1, np.searchsorted(keys, row_prefixes)


class _Kernel:
    """Computes similarities to the landmarks, stored as an n-gram by landmark bit matrix."""

    def __init__(self, landmarks: Sequence[np.ndarray]) -> None:
        self.norms = np.sqrt([len(ngrams) for ngrams in landmarks])
        self.bits = np.zeros((N_NGRAM_BUCKETS, (len(landmarks) + 7) // 8), np.uint8)
        for i, ngrams in enumerate(landmarks):
            self.bits[ngrams, i // 8] |= 128 >> i % 8

    def rows(self, ngram_sets: Sequence[np.ndarray]) -> np.ndarray:
        overlaps = [
            np.unpackbits(self.bits[ngrams], axis=1, count=len(self.norms)).sum(
                0, dtype=np.int32
            )
            / np.sqrt(len(ngrams))
            for ngrams in ngram_sets
        ]
        return np.array(overlaps) / self.norms


def _sample_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Draw a training sample stratified by language, with a per-language row ``number``."""
    valid_df = labelled_df.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(LETTER_PATTERN)
    )
    valid_df = valid_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    counts_df = valid_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = counts_df.orderBy("lang").limit(max_examples + 1).collect()
    if len(counts) > max_examples:
        raise ValueError("every language needs an example: raise max_examples")
    quota = max_examples // max(len(counts), 1)
    # Downsample to about twice the quota first, so a dominant language does not skew the window.
    rates = F.create_map(
        *(F.lit(value) for lang, n in counts for value in (lang, 2 * quota / n))
    )
    sampled_df = valid_df.filter(
        F.col("draw") <= rates.cast("map<string, double>")[F.col("lang")]
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return store(
        sampled_df.distinct()
        .withColumn("number", row_number)
        .filter(F.col("number") <= quota)
    )


def _extract_ngram_sets(batches: Batches) -> Batches:
    for batch in slice_batches(batches, BATCH_BYTES):
        ngrams, offsets = extract_ngrams(batch["text"].to_pylist())
        packed = [ngrams[start:end].tobytes() for start, end in pairwise(offsets)]
        yield pa.record_batch({"lang": batch["lang"], "grams": packed})


def _make_predictor(
    model: LanguageModel, confident_score: float = 0
) -> Callable[..., Column]:
    """Build a UDF that returns ``lang_pred``, ``score`` and ``familiarity``.

    Familiarity is only computed for scores below ``confident_score``. The model is serialized into
    the query plan, so it is freed along with the plan.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    n_seen = np.broadcast_to(model.seen, model.weights.shape).sum(axis=0)

    def compute_familiarity(text: str, lang_index: int) -> float:
        ngrams, _ = extract_ngrams([" ".join(regex.findall(PLAIN_WORD_PATTERN, text))])
        is_seen = np.broadcast_to(model.seen, model.weights.shape)[
            model.rows[ngrams], lang_index
        ]
        return is_seen.sum() / min(len(ngrams), n_seen[lang_index])

    def predict_batch(texts: list[str]) -> pa.Array:
        has_letter = np.array(
            [bool(regex.search(LETTER_PATTERN, text)) for text in texts]
        )
        ngrams, offsets = extract_ngrams(texts)
        # Multiply the batch's sparse n-gram presence matrix by the weights.
        weights = model.weights.take(model.rows.take(ngrams), axis=0)
        outputs = np.add.reduceat(weights, offsets[:-1], dtype=float)
        outputs /= np.sqrt(np.diff(offsets))[:, None]
        outputs = np.column_stack([outputs, np.where(has_letter, -np.inf, np.inf)])
        predicted = outputs.argmax(1)
        scores = has_letter * outputs.max(1).clip(0, 1).round(4)
        familiarity = np.ones(len(texts))
        for row in np.flatnonzero(has_letter & (scores < confident_score)):
            familiarity[row] = compute_familiarity(texts[row], predicted[row])
        return pa.StructArray.from_arrays(
            [labels[predicted], scores, familiarity],
            ["lang_pred", "score", "familiarity"],
        )

    def predict(column: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": column})], BATCH_BYTES)
        return pa.concat_arrays(
            [predict_batch(batch["text"].to_pylist()) for batch in batches]
        )

    return F.arrow_udf(predict, "lang_pred string, score double, familiarity double")
