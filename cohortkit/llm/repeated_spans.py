"""Deduplicate substrings: remove spans that also occur in a document with a smaller id.

A suffix array of the whole corpus does not fit on one machine, so the index is sharded by content.
Texts are split into pieces such that equal windows have equal anchors, and all pieces with the same
anchor go to the same shard. Within a shard, interval expansion on the Burrows-Wheeler transform
finds the first document containing each window. A hash-based prefilter keeps the shards small: a
piece whose anchor occurs only once cannot be a duplicate and is kept. Bytes are never removed on a
hash match alone. Byte-identical pieces are indexed only once.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import arrays
from cohortkit.llm.anchors import SEED_BYTES, STRIDE, split_into_pieces
from cohortkit.llm.arrays import SERIALIZED_SHARD_SCHEMA, Batches
from cohortkit.llm.burrows_wheeler import min_by_prefix
from cohortkit.llm.frames import (
    group_by_shard,
    estimate_shard_count,
    repartition_by_keys,
    store,
    materialize_bucketed,
    select_texts,
)
from cohortkit.sources.scratch import free_materialized

# Bytes of text a task processes at a time, and also the amount of input text per shard.
BATCH_BYTES = 4 << 20
# Each shard is indexed in partitions of this size, which fit in the CPU cache.
INDEX_BYTES = 128 << 10
# Size of the bitmap that flags hot anchors. A false positive only affects performance.
FREQUENCY_TABLE_SLOTS = 1 << 24
NO_OWNER = np.iinfo(np.int64).max

# ``version`` is a hash of the text that distinguishes different texts with the same id.
DOCUMENT_KEYS = ["doc_id", "version"]
RUN_FIELDS = {"start": "int", "n_windows": "int"}
CANDIDATE_FIELDS = {**RUN_FIELDS, "anchor": "int", "is_new": "boolean"}
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each input row.

    Texts are treated as UTF-8 bytes. A byte is removed if it lies in a window of ``min_bytes`` that
    also occurs in a document with a smaller id. Windows are matched against the original input and
    never cross document boundaries, so the first of several identical texts is kept intact, as are
    repeats within a single document. Spans are maximal and half-open, and may split a multi-byte
    character.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Duplicate
    rows get identical results, and rows with a null id are excluded from matching. Different texts
    with the same id are each compared against smaller ids. Empty input returns an empty DataFrame.
    """
    if min_bytes < SEED_BYTES:
        raise ValueError(f"min_bytes must be at least {SEED_BYTES}")
    corpus = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    corpus = corpus.withColumn("version", F.hash("text"))
    n_shards = estimate_shard_count(
        corpus, F.octet_length("text"), BATCH_BYTES, per_partition=1
    )
    candidates = store(
        _find_candidate_pieces(
            corpus.filter(F.isnotnull("doc_id")), min_bytes, n_shards
        )
    )
    # Shuffle the full texts only once; later steps reuse the bucketing.
    annotated = repartition_by_keys(corpus, *DOCUMENT_KEYS).join(
        candidates, DOCUMENT_KEYS, "left"
    )
    annotated = materialize_bucketed(annotated, *DOCUMENT_KEYS, compression="zstd")
    free_materialized(candidates)
    first_occurrences = store(
        _find_first_occurrence_windows(
            annotated.filter(F.isnotnull("suspect")), min_bytes, n_shards
        )
    )

    def remove_spans(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, BATCH_BYTES // 4):
            yield _remove_duplicate_spans(batch, min_bytes)

    return annotated.join(first_occurrences, DOCUMENT_KEYS, "left").mapInArrow(
        remove_spans, RESULT_SCHEMA
    )


def _find_candidate_pieces(corpus: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Collect each document's pieces with a non-unique anchor into the ``suspect`` column."""

    def to_shards(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, BATCH_BYTES):
            yield _build_anchor_entries(batch, window, n_shards)

    def filter_candidates(shard: pa.Table) -> pa.Table:
        pieces = arrays.deserialize_shard(shard)
        anchors = pieces["anchor"].to_numpy()
        is_candidate = np.array(pieces["is_suspect"]) | _mark_duplicates(anchors)[0]
        runs = pieces.drop_columns(["anchor", "is_suspect"])
        runs = runs.append_column("anchor", pa.array(anchors.astype(np.int32)))
        return _pack_runs(runs.filter(is_candidate), n_shards)

    # Sort so that a retried task produces the same batches and shard assignments.
    serialized = corpus.sortWithinPartitions(DOCUMENT_KEYS).mapInArrow(
        to_shards, SERIALIZED_SHARD_SCHEMA
    )
    candidate_runs = group_by_shard(serialized, n_shards).applyInArrow(
        filter_candidates, SERIALIZED_SHARD_SCHEMA
    )
    return _group_runs_by_document(
        candidate_runs, "suspect", CANDIDATE_FIELDS, n_shards
    )


def _n_run_shards(n_shards: int) -> int:
    """Return the shard count for window runs, which are small and need fewer shards."""
    return n_shards // 4 + 1


def _pack_runs(runs: pa.RecordBatch, n_shards: int) -> pa.Table:
    """Serialize window runs into shards keyed by ``doc_id``."""
    return pa.table(
        arrays.serialize_shards(
            runs, runs["doc_id"].to_numpy(), _n_run_shards(n_shards)
        )
    )


def _group_runs_by_document(
    serialized: DataFrame, output_col: str, fields: Mapping[str, str], n_shards: int
) -> DataFrame:
    """Collect serialized runs into one array per document, sorted by start offset."""

    def collect_runs(shard: pa.Table) -> pa.Table:
        sort_keys = [(column, "ascending") for column in (*DOCUMENT_KEYS, "start")]
        runs = arrays.deserialize_shard(shard).sort_by(sort_keys)
        group_starts, n_runs = arrays.runs(
            *(runs[column].to_numpy() for column in DOCUMENT_KEYS)
        )
        run_structs = runs.select(list(fields)).to_struct_array()
        run_lists = arrays.list_array(run_structs, arrays.lengths_to_offsets(n_runs))
        return pa.table(
            runs.select(DOCUMENT_KEYS)
            .take(group_starts)
            .append_column(output_col, run_lists)
        )

    fields_ddl = ", ".join(f"{column}: {dtype}" for column, dtype in fields.items())
    schema = f"doc_id long, version int, {output_col} array<struct<{fields_ddl}>>"
    return group_by_shard(serialized, _n_run_shards(n_shards)).applyInArrow(
        collect_runs, schema
    )


def _mark_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occur more than once, and one representative per value."""
    order = np.argsort(values)
    group_starts, counts = arrays.runs(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_representative = np.zeros(len(values), bool)
    is_duplicate[order], is_representative[order[group_starts]] = (
        np.repeat(counts > 1, counts),
        True,
    )
    return is_duplicate, is_representative


def _build_anchor_entries(
    batch: pa.RecordBatch, window: int, n_shards: int
) -> pa.RecordBatch:
    """Serialize the positions and anchors of a batch's pieces into shards.

    One representative per anchor is routed to that anchor's shard. The rest are already known to be
    candidates, so they are salted across shards to avoid skew from common anchors. ``is_new`` flags
    one piece in each set of identical pieces, and is only used to estimate the index size.
    """
    batch = batch.take(
        arrays.runs(*(batch[name].to_numpy() for name in DOCUMENT_KEYS))[0]
    )
    pieces = split_into_pieces(batch["text"], window)
    is_candidate, is_representative = _mark_duplicates(pieces.anchor)
    is_new = np.ones_like(is_candidate)
    is_new[is_candidate] = _mark_duplicates(pieces.content[is_candidate])[1]
    columns = {
        **{name: batch[name].to_numpy()[pieces.row] for name in DOCUMENT_KEYS},
        "start": pieces.start.astype(np.int32),
        "n_windows": pieces.n_windows.astype(np.int32),
        "anchor": pieces.anchor.view(np.int64),
        "is_new": is_new,
        "is_suspect": is_candidate,
    }
    salt = np.where(is_representative, 0, columns["doc_id"]).view(np.uint64)
    return arrays.serialize_shards(
        pa.record_batch(columns), pieces.anchor + salt, n_shards
    )


def _find_first_occurrence_windows(
    candidate_docs: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Collect each document's runs of candidate windows found in no earlier one into ``owned``."""
    hot_anchors = candidate_docs.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(candidate_docs, window)
    )

    def to_shards(batches: Batches) -> Batches:
        is_hot = np.unpackbits(hot_anchors.value).view(bool)
        for batch in arrays.slice_batches(batches, BATCH_BYTES):
            pieces = pa.concat_batches(
                list(_build_index_segments(batch, window, is_hot))
            )
            yield arrays.serialize_shards(pieces, pieces["anchor"].to_numpy(), n_shards)

    def find_runs_in_shard(shard: pa.Table) -> pa.Table:
        pieces = arrays.deserialize_shard(shard)
        partition_ids = pieces["anchor"].to_numpy() % (
            1 + pieces["piece"].nbytes // INDEX_BYTES
        )
        partitions = (
            pieces.filter(partition_ids == i) for i in arrays.distinct(partition_ids)
        )
        return _pack_runs(
            pa.concat_batches(
                [_find_first_occurrence_runs(x, window) for x in partitions]
            ),
            n_shards,
        )

    serialized = candidate_docs.mapInArrow(to_shards, SERIALIZED_SHARD_SCHEMA)
    first_runs = group_by_shard(serialized, n_shards).applyInArrow(
        find_runs_in_shard, SERIALIZED_SHARD_SCHEMA
    )
    return _group_runs_by_document(first_runs, "owned", RUN_FIELDS, n_shards)


def _find_hot_anchors(candidate_docs: DataFrame, window: int) -> np.ndarray:
    """Return a packed bitmap of anchors whose pieces alone would overflow an index partition."""
    slots = (
        candidate_docs.select(F.inline("suspect"))
        .filter("is_new")
        .groupBy("anchor")
        .agg(F.sum(F.col("n_windows") + window - 1).alias("n_bytes"))
        .filter(F.col("n_bytes") > INDEX_BYTES)
        .select(F.pmod("anchor", F.lit(FREQUENCY_TABLE_SLOTS)))
        .distinct()
    )
    flags = np.zeros(FREQUENCY_TABLE_SLOTS, bool)
    flags[slots.toArrow()[0].to_numpy()] = True
    return np.packbits(flags)


def _build_index_segments(
    batch: pa.RecordBatch, window: int, is_hot: np.ndarray
) -> Batches:
    """Yield the batch's distinct candidates, each with its first document and ``starts`` in it.

    Pieces with a hot anchor are split so that each distinct window becomes a separate piece,
    anchored by its own hash.
    """
    data, offsets = arrays.flatten_strings(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()

    def extract_substrings(positions: np.ndarray, n_bytes: np.ndarray) -> pa.Array:
        # Gather in chunks, because the indices take eight times as much memory as the bytes.
        split_points = range(2048, len(positions), 2048)
        index_chunks = map(
            arrays.ranges,
            np.split(positions, split_points),
            np.split(n_bytes, split_points),
        )
        buffer = np.concatenate([data[indices] for indices in index_chunks])
        return arrays.binary_array(buffer, arrays.lengths_to_offsets(n_bytes))

    def find_first_occurrences(
        positions: np.ndarray, n_bytes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the substrings that no smaller id has among those given.

        Return their indices, dictionary codes and rows, sorted by code and then by row.
        """
        codes = (
            extract_substrings(positions, n_bytes)
            .dictionary_encode()
            .indices.to_numpy()
        )
        rows = np.searchsorted(offsets, positions, "right") - 1
        min_doc_ids = np.full(len(codes), NO_OWNER)
        np.minimum.at(min_doc_ids, codes, doc_ids[rows])
        indices = np.flatnonzero(doc_ids[rows] == min_doc_ids[codes])
        indices = indices[np.lexsort((rows[indices], codes[indices]))]
        return indices, codes[indices], rows[indices]

    def build_pieces(
        anchors: np.ndarray, positions: np.ndarray, n_bytes: np.ndarray
    ) -> pa.RecordBatch:
        indices, codes, rows = find_first_occurrences(positions, n_bytes)
        group_starts, n_starts = arrays.runs(codes, rows)
        starts = (positions[indices] - offsets[rows]).astype(np.int32)
        representatives = indices[group_starts]
        return pa.record_batch(
            {
                **{
                    name: batch[name].take(rows[group_starts]) for name in DOCUMENT_KEYS
                },
                "anchor": anchors[representatives].astype(np.int32),
                "starts": arrays.list_array(
                    starts, arrays.lengths_to_offsets(n_starts)
                ),
                "piece": extract_substrings(
                    positions[representatives], n_bytes[representatives]
                ),
            }
        )

    run_starts, n_windows = _locate_runs(batch["suspect"], offsets, window)
    anchors = batch["suspect"].flatten().field("anchor").to_numpy()
    n_bytes = n_windows + window - 1
    needs_split = is_hot[anchors % FREQUENCY_TABLE_SLOTS]
    cold_idx, hot_idx = (
        np.flatnonzero(mask & (n_windows > 0)) for mask in (~needs_split, needs_split)
    )
    yield build_pieces(anchors[cold_idx], run_starts[cold_idx], n_bytes[cold_idx])
    hot_idx = hot_idx[find_first_occurrences(run_starts[hot_idx], n_bytes[hot_idx])[0]]
    for chunk in np.split(
        hot_idx, arrays.runs(np.cumsum(n_windows[hot_idx]) // STRIDE)[0][1:]
    ):
        positions = arrays.ranges(run_starts[chunk], n_windows[chunk])
        lengths = np.full_like(positions, window)
        yield build_pieces(
            arrays.hash_stretches(data, positions, lengths), positions, lengths
        )


def _find_first_occurrence_runs(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of windows that first occur in their own piece's document."""
    encoded = pieces["piece"].dictionary_encode()
    doc_ids = pieces["doc_id"].to_numpy()
    text, offsets = arrays.flatten_strings(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    n_windows = np.diff(offsets)[codes] - window + 1
    piece_idx, positions = arrays.lengths_to_parent_indices(n_windows), arrays.ranges(
        offsets[codes], n_windows
    )
    # Substrings that cross a piece boundary are not valid windows, so they keep NO_OWNER.
    min_doc_ids = np.full(len(text), NO_OWNER)
    np.minimum.at(min_doc_ids, positions, doc_ids[piece_idx])
    owned_idx = np.flatnonzero(
        min_by_prefix(text, min_doc_ids, window)[positions] == doc_ids[piece_idx]
    )

    run_starts, run_lengths = arrays.runs(
        owned_idx - np.arange(len(owned_idx)), piece_idx[owned_idx]
    )
    piece_idx = piece_idx[owned_idx[run_starts]]
    run_offsets = positions[owned_idx[run_starts]] - offsets[codes[piece_idx]]
    piece_starts = pieces["starts"].take(piece_idx)
    run_idx = arrays.lengths_to_parent_indices(piece_starts.value_lengths().to_numpy())
    return pa.record_batch(
        {
            **{name: pieces[name].take(piece_idx[run_idx]) for name in DOCUMENT_KEYS},
            "start": (piece_starts.flatten().to_numpy() + run_offsets[run_idx]).astype(
                np.int32
            ),
            "n_windows": run_lengths[run_idx].astype(np.int32),
        }
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Remove the bytes covered by any candidate window that is not a first occurrence."""
    data, offsets = arrays.flatten_strings(batch["text"])
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[arrays.ranges(*_locate_runs(batch["suspect"], offsets, window))] = True
    is_duplicate[arrays.ranges(*_locate_runs(batch["owned"], offsets, window))] = False
    duplicates = np.flatnonzero(is_duplicate)
    rows = np.searchsorted(offsets, duplicates, "right") - 1
    is_span_start = (np.diff(duplicates, prepend=0) > window) | (
        np.diff(rows, prepend=-1) > 0
    )
    first_idx, counts = arrays.runs(np.cumsum(is_span_start))
    rows = rows[first_idx]
    starts = duplicates[first_idx]
    ends = duplicates[first_idx + counts - 1] + window

    keep_mask = np.ones(len(data), bool)
    keep_mask[arrays.ranges(starts, ends - starts)] = False
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.list_array(spans, span_offsets),
            "kept": arrays.binary_array(data[keep_mask], kept_offsets),
        }
    )


def _locate_runs(
    runs: pa.Array, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's offset in the batch's bytes and its window count, clipped to its text."""
    rows = arrays.lengths_to_parent_indices(
        runs.value_lengths().fill_null(0).to_numpy()
    )
    starts = runs.flatten().field("start")
    n_windows = runs.flatten().field("n_windows")
    positions = offsets[rows] + starts.to_numpy()
    max_windows = np.maximum(offsets[rows + 1] - window + 1 - positions, 0)
    return positions, np.minimum(n_windows.to_numpy(), max_windows)
