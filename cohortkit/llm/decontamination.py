"""Detect documents that contain verbatim or paraphrased benchmark items.

Every document passage is projected into a latent semantic space and compared with the benchmark
passages by cosine similarity. The few candidate matches are then verified by word overlap in the
same task, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortkit.llm import latent_space
from cohortkit.llm.arrays import Batches, slice_batches
from cohortkit.llm.frames import broadcasting, store, store_ids, select_texts
from cohortkit.llm.latent_space import STRIP_WORDS, HashedWords
from cohortkit.operators.reshape import append
from cohortkit.sources.scratch import free_materialized

BATCH_BYTES = 1 << 21
# Number of document passages compared with the items at a time, regardless of document length.
COMPARED_PASSAGES = 512
# Maximum words per item passage, and approximate passages per search block. Together they bound
# the broadcast size regardless of the size of the benchmark.
PASSAGE_WORDS = 64
PASSAGES_PER_BLOCK = 8192
# An item with no answer is treated as a completion task, with its trailing words as the answer.
TRAILING_WORDS = 3
# Matches of up to this many words can occur in any text by chance.
CHANCE_MATCH_WORDS = 2
# A short item is a candidate when its estimated containment in a passage reaches this threshold.
MIN_CONTAINMENT = 0.5

ITEM_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "words": pa.list_(pa.int64()),
        "answer": pa.list_(pa.int64()),
    }
)
LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search parameters and match thresholds for leak detection.

    The latent space has ``rank`` dimensions. It is fitted on all benchmark and corpus passages,
    with the corpus given ``corpus_weight`` times the total weight of the benchmark.
    A candidate is a leak if it contains ``min_overlap`` of an item passage's words in order, or
    ``min_overlap_with_answer`` of them plus the answer. Both cases require at least ``min_words``
    words in order and a rarity-weighted coverage of ``min_coverage``, so that common words alone
    cannot produce a match.

    An item shorter than ``min_words`` must match as an exact phrase. An item of one or two words
    must also have its answer nearby or be the entire document. In scripts without spaces, each
    character counts as a word.
    """

    rank: int = 256
    corpus_weight: float = 0.5
    min_cosine: float = 0.25
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.35
    min_words: int = 7
    min_coverage: float = 0.5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per leaked ``doc_id``, ``item_id`` pair, with the maximum of each metric.

    The metrics are ``cosine`` (similarity in the latent space), ``overlap`` (longest common
    subsequence length divided by the passage's word count) and ``has_answer``. ``benchmark`` has
    ``item_id``, ``text`` and optionally ``answer``. Every item is searched for. Null or empty texts
    and items never match; long texts, items and answers are processed in full. Identical items are
    each reported, duplicate rows are reported once, and null ids are preserved. The result is empty
    if either input is empty. Only one block of items is collected to the driver at a time.
    """
    spark = docs.sparkSession
    corpus = select_texts(docs)
    items = store(_split_item_passages(benchmark))
    n_passages, n_answer_words = items.agg(
        F.count("*"), F.sum(F.size("answer"))
    ).first()
    if n_passages == 0:
        return spark.createDataFrame(LEAK_SCHEMA.empty_table())
    # The weights and every fitting pass reuse the terms, so materialize them to tokenize only once.
    terms = store(latent_space.encode_terms(corpus))
    weights, n_docs = latent_space.compute_term_weights(terms)
    training_df = _build_training_rows(terms, n_docs, items, n_passages, config)
    basis = latent_space.right_singular_vectors(training_df, weights, config.rank)
    free_materialized(terms)

    def search_block(block: DataFrame) -> DataFrame:
        def scan_partition(batches: Batches) -> Batches:
            matcher = _PassageMatcher(
                queries_bc.value.to_pylist(), *model_bc.value, config
            )
            for batch in slice_batches(batches, BATCH_BYTES):
                if leaks := list(matcher.leaks(batch)):
                    yield pa.RecordBatch.from_pylist(leaks, LEAK_SCHEMA)

        if len(passages := block.toArrow()) == 0:
            return spark.createDataFrame(LEAK_SCHEMA.empty_table())
        with broadcasting(spark, passages) as queries_bc:
            return store(
                corpus.mapInArrow(scan_partition, from_arrow_schema(LEAK_SCHEMA))
            )

    n_blocks = ceil((n_passages + n_answer_words / PASSAGE_WORDS) / PASSAGES_PER_BLOCK)
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks))
    with broadcasting(spark, (weights, basis)) as model_bc:
        matches = append(
            *(search_block(items.where(block_id == n)) for n in range(n_blocks))
        )
    max_metrics = (
        F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")
    )
    return matches.groupBy("doc_id", "item_id").agg(*max_metrics)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents that leak a benchmark item. Rows with a null id are keyed by a text hash."""
    join_key = F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]))
    leaks = find_leaks(docs.select(join_key.alias("doc_id"), "text"), benchmark, config)
    contaminated_ids = store_ids(leaks.select("doc_id"))
    return docs.join(
        contaminated_ids, join_key == contaminated_ids["doc_id"], "left_anti"
    )


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm."""
    position_masks: dict[int, int] = {}
    for index, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << index
    row = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        matched = row & mask
        row = (row + matched | row - matched) & full_mask
    return len(pattern) - row.bit_count()


class _PassageMatcher:
    """Match a block of benchmark passages against batches of documents."""

    def __init__(
        self,
        queries: list[dict],
        weights: np.ndarray,
        basis: np.ndarray,
        config: LeakSearchConfig,
    ) -> None:
        basis = basis.astype(np.float32)
        self.queries = queries
        self.weights = weights
        self.basis = basis
        self.search = config
        terms = latent_space.build_padded_terms([query["words"] for query in queries])
        norms = latent_space.norms(terms, weights)
        latent = latent_space.project(terms, weights, basis) / norms[:, None]
        # A short query has low cosine similarity even with a passage that contains all its words.
        is_short = np.count_nonzero(terms, axis=1) < STRIP_WORDS
        self.enough = np.where(is_short, MIN_CONTAINMENT * norms, np.inf).astype(
            np.float32
        )
        # Rescale so that a passage scores 1 against itself, however lossy the projection is.
        self.targets = (
            latent / np.maximum((latent**2).sum(axis=1), 1e-6)[:, None]
        ).T.copy()
        # With fewer items than dimensions, it is cheaper to project directly onto the items.
        if len(queries) <= basis.shape[1]:
            self.basis = basis @ self.targets
            self.targets = None

    def leaks(self, batch: pa.RecordBatch) -> Iterator[dict]:
        words = HashedWords.of(batch["text"])
        strips, strip_offsets = words.strips()
        for passage_idx, query_idx, similarity in self._candidates(strips):
            row_idx = np.searchsorted(strip_offsets, passage_idx + 1, "right") - 1
            text = words.hashes[
                words.offsets[row_idx] : words.offsets[row_idx + 1]
            ].view(np.int64)
            start = (passage_idx - strip_offsets[row_idx]) * STRIP_WORDS
            item = self.queries[query_idx]
            margin = len(item["words"])
            window = slice(max(start - margin, 0), start + 2 * STRIP_WORDS + margin)
            if metrics := self._check(item, text, window):
                cosine = round(min(float(similarity), 1), 2)
                doc_id = batch["doc_id"][row_idx].as_py()
                yield {
                    "doc_id": doc_id,
                    "item_id": item["item_id"],
                    "cosine": cosine,
                    **metrics,
                }

    def _candidates(self, strips: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield the passage index, query index and cosine similarity of each candidate pair."""
        all_norms = latent_space.norms(
            np.hstack([strips[:-1], strips[1:]]), self.weights
        )
        for start in range(0, len(all_norms), COMPARED_PASSAGES):
            end = start + COMPARED_PASSAGES
            latent = latent_space.project(
                strips[start : end + 1], self.weights, self.basis
            )
            scores = latent[:-1] + latent[1:]
            norms = all_norms[start:end]
            if self.targets is not None:
                scores = scores @ self.targets
            is_similar = scores >= self.search.min_cosine * norms[:, None]
            hits = np.flatnonzero(is_similar | (scores >= self.enough))
            passage_indices, query_indices = np.divmod(hits, len(self.queries))
            yield from zip(
                start + passage_indices,
                query_indices,
                scores.ravel()[hits] / norms[passage_indices],
            )

    def _check(self, item: dict, text: np.ndarray, window: slice) -> dict | None:
        config = self.search
        words = item["words"]
        answer = item["answer"]
        window_words = text[window].tolist()
        is_present = list(map(set(window_words).__contains__, words))

        def is_below_threshold(n: int) -> bool:
            min_matches = min(config.min_words, len(words))
            return n < min_matches or n / len(words) < config.min_overlap_with_answer

        # The unordered match count is a cheap upper bound on the LCS length, so check it first.
        if is_below_threshold(sum(is_present)) or is_below_threshold(
            lcs_len := lcs_length(words, window_words)
        ):
            return None
        overlap = lcs_len / len(words)
        answer_context = text[
            max(window.start - len(answer), 0) : window.stop + len(answer)
        ]
        has_answer = bool(answer) and _contains_phrase(answer_context, answer)
        if len(words) < config.min_words:
            is_significant = (
                len(words) > CHANCE_MATCH_WORDS or has_answer or len(text) == len(words)
            )
            if not (is_significant and _contains_phrase(text[window], words)):
                return None
        term_weights = abs(self.weights[latent_space.hashes_to_terms(np.array(words))])
        coverage = np.average(is_present, weights=term_weights)
        if coverage >= config.min_coverage and (
            has_answer or overlap >= config.min_overlap
        ):
            return {"overlap": overlap, "has_answer": has_answer}
        return None


def _contains_phrase(text: np.ndarray, words: list[int]) -> bool:
    """Return whether the words occur contiguously in the text."""
    return np.array(words, np.int64).tobytes() in text.tobytes()


def _split_item_passages(benchmark: DataFrame) -> DataFrame:
    """Split each item's hashed words into evenly sized passages, each with the hashed answer."""

    def hash_words(column: pa.Array) -> list[np.ndarray]:
        hashes, offsets = HashedWords.of(column)
        return [hashes[start:end].view(np.int64) for start, end in pairwise(offsets)]

    def get_trailing_words(words: np.ndarray) -> np.ndarray:
        return words[-TRAILING_WORDS:] if len(words) > TRAILING_WORDS else words[:0]

    def split_passages(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES):
            ids, questions, answers = batch["item_id"].to_pylist(), *map(
                hash_words, batch.columns[1:]
            )
            passages = [
                {
                    "item_id": item_id,
                    "words": passage,
                    "answer": answer if len(answer) else get_trailing_words(words),
                }
                for item_id, words, answer in zip(ids, questions, answers)
                if len(words)
                for passage in np.array_split(words, ceil(len(words) / PASSAGE_WORDS))
            ]
            yield pa.RecordBatch.from_pylist(passages, ITEM_SCHEMA)

    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    return items.mapInArrow(split_passages, from_arrow_schema(ITEM_SCHEMA)).distinct()


def _build_training_rows(
    corpus: DataFrame,
    n_docs: int,
    items: DataFrame,
    n_passages: int,
    config: LeakSearchConfig,
) -> DataFrame:
    """Union the corpus ``terms`` and the benchmark passage ``words``, each with a ``scale``."""
    doc_weight = config.corpus_weight * n_passages / max(n_docs, 1)
    # Each task emits a matrix of several megabytes, so coalesce to at most one partition per core.
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_item_partitions = min(n_cores, ceil(n_passages / PASSAGES_PER_BLOCK))
    return append(
        corpus.select("terms", F.lit(doc_weight**0.5).alias("scale")).coalesce(n_cores),
        items.select("words", F.lit(1.0).alias("scale")).coalesce(n_item_partitions),
    )
