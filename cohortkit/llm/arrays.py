"""NumPy utilities for processing Arrow record batches inside Spark tasks."""

from __future__ import annotations

import io
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
SERIALIZED_SHARD_SCHEMA = "shard long, parcel binary"

# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class BoundedCache(dict):
    """Memoization cache that evicts all entries on a miss once it has reached ``capacity``."""

    def __init__(self, function: Callable, capacity: float = float("inf")) -> None:
        self.function, self.capacity = function, capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.capacity:
            self.clear()
        value = self[key] = self.function(key)
        return value


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Batches:
    """Yield slices with at most ``max_bytes`` in ``column``, excluding each slice's first row."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            lengths = values.value_lengths()
            width = values.type.value_type.byte_width
        else:
            lengths, width = pc.binary_length(values), 1
        sizes = width * lengths.fill_null(0).to_numpy().astype(np.int64)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes + ROW_BYTES) // max_bytes)) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def runs(
    values: np.ndarray, *other_arrays: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs over which all the arrays are constant."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    for other in other_arrays:
        is_start[1:] |= other[1:] != other[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is many times faster here than ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def pack_shards(
    columns: Mapping | pa.RecordBatch, shard_keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Hash-partition rows by ``shard_keys`` into one row of list columns per ``shard``.

    Spark shuffles these much faster than many small rows.
    """
    shard_ids = (mix64(shard_keys.astype(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts, lengths = runs(shard_ids[order])
    sorted_batch = pa.record_batch(columns).take(order)
    offsets = lengths_to_offsets(lengths)
    list_columns = {
        name: list_array(sorted_batch[name], offsets)
        for name in sorted_batch.schema.names
    }
    return pa.record_batch(
        {"shard": shard_ids[order[starts]].astype(np.int64), **list_columns}
    )


def unpack_shard(shard: pa.Table) -> dict[str, pa.Array]:
    """Flatten one shard's :func:`pack_shards` output back into the original columns."""
    return {
        name: shard[name].combine_chunks().flatten() for name in shard.column_names[1:]
    }


def serialize_shards(
    batch: pa.RecordBatch, shard_keys: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Partition rows like :func:`pack_shards` and serialize each shard as an Arrow IPC stream.

    The result has :data:`SERIALIZED_SHARD_SCHEMA`. Columnar compression halves its size.
    """
    packed = pack_shards(batch, shard_keys, n_shards)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    list_columns = packed.drop_columns("shard")
    payloads = []
    for i in range(len(list_columns)):
        with pa.ipc.new_stream(
            sink := io.BytesIO(), list_columns.schema, options=options
        ) as stream:
            stream.write_batch(list_columns.slice(i, 1))
        payloads.append(sink.getvalue())
    return pa.record_batch(
        {"shard": packed["shard"], "parcel": pa.array(payloads, pa.binary())}
    )


def deserialize_shard(shard: pa.Table) -> pa.RecordBatch:
    """Deserialize one shard's :func:`serialize_shards` output into a single record batch."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload.as_buffer(), options=options)
        for payload in shard["parcel"]
    )
    list_columns = pa.concat_batches([stream.read_next_batch() for stream in streams])
    return pa.record_batch(
        [column.flatten() for column in list_columns.columns], list_columns.schema.names
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_stretches(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. The ranges must be non-empty."""
    limbs = sliding_uint64(data)
    hashes = mix64(
        limbs[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    # Process a few thousand ranges at a time, so that their 64-bit limbs stay in the CPU cache.
    for chunk_start in range(0, len(long_indices), 2048):
        chunk = long_indices[chunk_start : chunk_start + 2048]
        n_tail_limbs = (lengths[chunk] - 1) // 8
        offsets = lengths_to_offsets(n_tail_limbs)
        byte_offsets = ranges(1, n_tail_limbs) * 8
        tail_limbs = limbs[np.repeat(starts[chunk], n_tail_limbs) + byte_offsets]
        tail_limbs[offsets[1:] - 1] &= LOW_BYTE_MASKS[lengths[chunk] - 8 * n_tail_limbs]
        limb_hashes = mix64(
            mix64(tail_limbs) + byte_offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[chunk] += np.add.reduceat(limb_hashes, offsets[:-1])
    return hashes


def hash_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of lowercased word hashes for all texts, and the offsets of each text."""
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(
        b"\0" + data.tobytes().translate(word_byte_table) + b"\0", bool
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return hash_stretches(data, starts, ends - starts), np.searchsorted(starts, offsets)
