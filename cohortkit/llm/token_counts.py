"""Compute exact token counts for documents of any length using overlapping chunks.

The chunks of a long document are encoded independently by different tasks. Adjacent chunks are
merged at the first stable word boundary that both report within their overlap (see
``chunk_encoder``). If there is none, for example inside a very long word, the document is
re-chunked with a larger overlap.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.arrays import Batches, slice_batches
from cohortkit.llm.chunk_encoder import ChunkEncoder, validate_tokenizer_definition
from cohortkit.llm.frames import repartition_by_keys, store, select_texts
from cohortkit.operators.reshape import append
from cohortkit.operators.skew import count_copies, repeat_rows
from cohortkit.sources.files import FileSystem

BATCH_BYTES = 1 << 20
OVERLAP_GROWTH_FACTOR = 16
DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_bytes"]
DOCUMENT_SCHEMA = "doc_id long, text_hash long, n_bytes long"
BOUNDARIES_TYPE = pa.map_(pa.int32(), pa.int32())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each row of ``docs``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Counts match encoding the whole text
    without added tokens, regardless of chunk and overlap size. Null and empty texts have 0 tokens.
    Duplicate rows and null ids are handled like any other row. Empty input returns an empty
    DataFrame.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must be from 1 to chunk_chars")
    definition = FileSystem(docs.sparkSession, tokenizer_path).read_text(tokenizer_path)
    validate_tokenizer_definition(definition)
    encode = _make_chunk_encoder(docs, definition)
    corpus = select_texts(docs).withColumns(
        {
            "text_hash": F.xxhash64("text"),
            "n_bytes": F.octet_length("text").cast("long"),
        }
    )
    # Single-chunk documents need no merging, so encode them without a shuffle.
    is_single_chunk = F.col("n_bytes") <= chunk_chars
    single_chunk_counts = encode(
        _split_into_chunks(corpus.filter(is_single_chunk), chunk_chars, overlap_chars)
    )
    counts = [single_chunk_counts.withColumn("n_chunks", F.lit(1).cast("long"))]
    pending = corpus.filter(~is_single_chunk)
    while True:
        chunks = count_copies(_split_into_chunks(pending, chunk_chars, overlap_chars))
        merged = store(
            _merge_chunk_counts(
                encode(repartition_by_keys(chunks, "text_hash", "start"))
            )
        )
        counts.append(repeat_rows(merged.filter("is_aligned")))
        unaligned = merged.filter("NOT is_aligned")
        if unaligned.isEmpty():
            return append(*counts).select("doc_id", "n_bytes", "n_tokens", "n_chunks")
        pending = store(pending.join(unaligned, ["text_hash", "n_bytes"], "left_semi"))
        overlap_chars *= OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)


def _split_into_chunks(
    corpus: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into chunks with a ``start`` offset and overlap sizes ``n_head``, ``n_tail``."""

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES):
            row_indices, chunks = [], []
            for row_idx, text in enumerate(batch["text"].to_pylist()):
                starts = range(0, max(len(text) - overlap_chars, 1), chunk_chars)
                row_indices += [row_idx] * len(starts)
                chunks += [
                    {
                        "start": start,
                        "text": text[start : start + chunk_chars + overlap_chars],
                        "n_head": overlap_chars * (start > 0),
                        "n_tail": overlap_chars * (start < starts[-1]),
                    }
                    for start in starts
                ]
            keys = batch.select(DOCUMENT_COLUMNS).take(row_indices)
            values = pa.RecordBatch.from_pylist(chunks)
            yield pa.record_batch(
                keys.columns + values.columns, DOCUMENT_COLUMNS + values.schema.names
            )

    return corpus.mapInArrow(
        chunk_batches,
        f"{DOCUMENT_SCHEMA}, start long, text string, n_head long, n_tail long",
    )


def _make_chunk_encoder(
    docs: DataFrame, definition: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that replaces chunk text with ``n_tokens`` and the overlap boundaries."""
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def encode_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in slice_batches(batches, BATCH_BYTES):
            encoder = encoder or ChunkEncoder(broadcast_definition.value)
            chunk_columns = (
                batch.select(["text", "n_head", "n_tail"]).to_pydict().values()
            )
            n_tokens, heads, tails = zip(*map(encoder.encode, *chunk_columns))
            yield (
                batch.drop_columns("text")
                .append_column("n_tokens", pa.array(n_tokens))
                .append_column("head", pa.array(heads, BOUNDARIES_TYPE))
                .append_column("tail", pa.array(tails, BOUNDARIES_TYPE))
            )

    def encode(chunks: DataFrame) -> DataFrame:
        added_fields = "n_tokens long, head map<int, int>, tail map<int, int>"
        return chunks.mapInArrow(
            encode_batches, f"{chunks.drop('text').schema.toDDL()}, {added_fields}"
        )

    return encode


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, counting each overlap only once.

    ``is_aligned`` is true if every pair of adjacent chunks shares a boundary to merge at.
    """
    doc_window = Window.partitionBy(DOCUMENT_COLUMNS).orderBy("start")
    with_next_chunk = chunks.withColumns(
        {
            "next_head": F.lead("head").over(doc_window),
            "step": (F.lead("start").over(doc_window) - F.col("start")).cast("int"),
        }
    )
    tail = F.col("tail")
    next_head = F.col("next_head")
    step = F.col("step")
    shared_boundaries = F.filter(
        F.map_keys(tail), lambda offset: F.map_contains_key(next_head, offset - step)
    )
    boundary = F.array_min(shared_boundaries)
    # The next chunk counts from its own start, so subtract its tokens before the boundary here.
    net_tokens = F.when(step.isNull(), F.col("n_tokens")).otherwise(
        tail[boundary] - next_head[boundary - step]
    )
    return (
        with_next_chunk.withColumn("share", net_tokens)
        .groupBy(*DOCUMENT_COLUMNS, "n_copies")
        .agg(
            F.sum("share").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            (F.count("share") == F.count("*")).alias("is_aligned"),
        )
    )
