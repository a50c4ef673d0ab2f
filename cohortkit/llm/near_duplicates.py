"""Near-duplicate clustering using BagMinHash, LSH banding and exact similarity verification.

Candidate pairs are never materialized. Documents that share a band form a candidate group, or cell.
Each task compares a bounded slice of a cell against a bounded block of its members (the pivots) and
returns only the edges that merge two clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortkit.llm import arrays, bag_minhash
from cohortkit.llm.arrays import (
    GOLDEN_GAMMA,
    Batches,
    slice_batches,
    list_array,
    mix64,
    lengths_to_parent_indices,
    runs,
)
from cohortkit.llm.frames import (
    estimate_shard_count,
    repartition_by_keys,
    get_shuffle_partitions,
    deduplicate_by_id,
    store,
    store_ids,
    select_texts,
)
from cohortkit.operators.components import connected_components
from cohortkit.operators.reshape import make_struct
from cohortkit.operators.skew import salted_join

BATCH_BYTES = 2 << 20
# Approximate number of pivots and other cell members that a task holds in memory at once.
PIVOTS_PER_BLOCK = 64
MEMBERS_PER_SLICE = 256
# A shingle in more documents than this is assumed to span clusters, without checking their labels.
COMMON_SHINGLE_THRESHOLD = 8
# Edges are much smaller than their source texts, so many partitions are coalesced into one task,
# which holds LINK_BATCHES batches in memory at a time.
PARTITIONS_PER_LINK_TASK = 1024
LINK_BATCHES = 128

PACKED_SHINGLE_SCHEMA = "shard long, doc_id array<long>, label array<long>, weight array<int>, key array<long>"
PACKED_UNIQUE_WEIGHT_SCHEMA = "shard long, doc_id array<long>, weight array<int>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_registers: int = 5


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, its cluster's ``class_id`` and a ``kept`` flag for each row of ``docs``.

    Two documents are linked if the weighted Jaccard similarity of their bags of lowercased word
    shingles reaches the threshold. Clusters are the connected components of these links. The
    smallest id in a cluster is its ``class_id`` and is the one kept, which also breaks ties.

    Texts shorter than a shingle match only texts with the same words, so null and empty texts form
    one cluster. Long texts are not truncated. Rows with the same id are treated as one document and
    get the same result; if their texts differ, the one that sorts first is used. Rows with a null
    id have no cluster and are kept. Empty input gives empty output.
    """
    texts = select_texts(docs)
    clusters = _assign_clusters(deduplicate_by_id(texts), similarity)
    labelled = salted_join(texts.select("doc_id"), clusters, ["doc_id"], "left")
    return labelled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, plus all rows with a null id, preserving all columns."""
    deduplicated = deduplicate_by_id(docs)
    canonical_ids = (
        _assign_clusters(select_texts(deduplicated), similarity)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    return docs.filter(F.isnull("doc_id")).unionByName(
        deduplicated.join(canonical_ids, "doc_id", "left_semi")
    )


def _assign_clusters(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign a ``class_id`` to each ``doc_id``. The corpus must have one row per id."""
    sketches = store(_compute_sketches(corpus, similarity))
    exact_duplicates = store_ids(
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    sketches = salted_join(sketches, exact_duplicates, ["digest"], "left", "n_copies")
    sketches = sketches.withColumn("original", F.coalesce("original", "doc_id"))
    cells = store_ids(_build_candidate_cells(sketches.filter("doc_id = original")))
    candidates = store_ids(cells.select("doc_id").distinct())
    bags = store(
        _compute_bags(corpus.join(candidates, "doc_id", "left_semi"), similarity)
    )
    clusters = _relabel_by_min_id(
        _resolve_clusters(candidates, cells, bags, similarity.threshold)
    )
    labelled = salted_join(
        sketches.select("doc_id", "original"), clusters, ["original"], "left"
    )
    return store_ids(
        labelled.select("doc_id", F.coalesce("label", "original").alias("class_id"))
    )


def _compute_sketches(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's LSH band keys and a 128-bit digest of its shingle bag."""
    n_bands = similarity.n_bands

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES):
            bags = bag_minhash.build_shingle_bags(
                batch["text"], similarity.shingle_words
            )
            signatures = bag_minhash.compute_signatures(
                bags, n_bands * similarity.band_registers
            )
            band_keys = bag_minhash.compute_band_keys(signatures, n_bands).view(
                np.int64
            )
            entry_hashes = mix64(
                bags.shingles + bags.weights.astype(np.uint64) * GOLDEN_GAMMA
            )
            digests = np.add.reduceat(
                np.stack([entry_hashes, mix64(entry_hashes)], 1), bags.offsets[:-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [digest.tobytes() for digest in digests],
                    "bands": list_array(
                        band_keys.ravel(), np.arange(len(batch) + 1) * n_bands
                    ),
                }
            )

    return corpus.mapInArrow(
        sketch_batches, "doc_id long, digest binary, bands array<long>"
    )


def _compute_bags(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build_shingle_sets(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES):
            bags = bag_minhash.build_shingle_bags(
                batch["text"], similarity.shingle_words
            )
            elements, offsets = bags.as_sets()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "bag": list_array(elements.view(np.int64), offsets),
                }
            )

    return corpus.mapInArrow(build_shingle_sets, "doc_id long, bag array<long>")


def _build_candidate_cells(sketches: DataFrame) -> DataFrame:
    """Return ``cell, doc_id`` rows such that any two documents sharing a band share a cell.

    Buckets with the same minimum ``doc_id`` are merged into one cell, so a group of near duplicates
    is not verified once per band.
    """
    members = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    shared_buckets = store(
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("cell"), F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    joined = salted_join(members, shared_buckets, ["bucket"], "inner", "n_members")
    return joined.select("cell", "doc_id").distinct()


def _resolve_clusters(
    candidates: DataFrame, cells: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return each candidate's ``doc_id`` and ``label``, the id of one member of its cluster.

    The first pass compares each cell against one block of pivots. This resolves small cells, and
    large cells that form a single cluster. The second pass uses all members still outside their
    cell's largest cluster as pivots, so every pair in a cell ends up resolved.
    """
    labels = candidates.select("doc_id", F.col("doc_id").alias("label"))
    cell_sizes = store_ids(cells.groupBy("cell").agg(F.count("*").alias("n_members")))
    members = salted_join(
        cells, cell_sizes, ["cell"], "inner", "n_members"
    ).withColumns(
        {
            "is_pivot": _assign_partition(F.col("n_members"), PIVOTS_PER_BLOCK) == 0,
            "n_pivots": F.lit(1),
        }
    )
    first_pass = members.withColumn("label", F.col("doc_id"))
    labels = _merge_labels(labels, _find_edges(first_pass, bags, threshold))

    unresolved = _select_multi_cluster_cells(
        members.filter("NOT is_pivot").join(labels, "doc_id")
    )
    if unresolved.isEmpty():
        return labels
    unmatchable = _find_unmatchable_docs(
        unresolved.select("doc_id", "label").distinct(), bags, threshold
    )
    second_pass = _select_multi_cluster_cells(
        unresolved.join(unmatchable, "doc_id", "left_anti")
    )
    return _merge_labels(labels, _find_edges(second_pass, bags, threshold))


def _assign_partition(n_rows: Column, rows_per_partition: int) -> Column:
    """Hash ``doc_id`` to a partition, splitting ``n_rows`` into about ``rows_per_partition`` each."""
    return F.pmod(
        F.xxhash64("doc_id", F.lit(rows_per_partition)),
        F.ceil(n_rows / rows_per_partition),
    )


def _select_multi_cluster_cells(members: DataFrame) -> DataFrame:
    """Select members of multi-cluster cells, marking those outside the largest cluster as pivots."""
    members = store_ids(members.select("cell", "doc_id", "label"))
    cell_stats = store_ids(
        members.groupBy("cell", "label")
        .agg(F.count("*").alias("n"))
        .groupBy("cell")
        .agg(
            F.sum("n").alias("n_members"),
            (F.sum("n") - F.max("n")).alias("n_pivots"),
            F.max(F.struct("n", "label"))["label"].alias("largest"),
        )
        .filter("n_pivots > 0")
    )
    joined = salted_join(members, cell_stats, ["cell"], "inner", "n_members")
    return joined.withColumn("is_pivot", F.col("label") != F.col("largest"))


def _find_unmatchable_docs(
    labels: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Find documents with too many shingles exclusive to their cluster to match any other cluster.

    The bound never discards a true match, and prunes large cells that share only boilerplate.
    """
    candidates = store(labels.join(bags, "doc_id"))
    n_shards = estimate_shard_count(
        candidates, 8 * F.size("bag"), BATCH_BYTES, per_partition=1
    )

    def shard_by_shingle(batches: Batches) -> Batches:
        for batch in slice_batches(batches, BATCH_BYTES, "bag"):
            weights = batch["bag"].value_lengths()
            keys = batch["bag"].flatten().to_numpy()
            # Emit only enough occurrences of a common shingle for it to be treated as shared.
            emit_indices = np.flatnonzero(
                _rank_and_count_duplicates(keys)[0] <= COMMON_SHINGLE_THRESHOLD
            )
            postings = batch.select(["doc_id", "label"]).append_column(
                "weight", weights
            )
            postings = postings.take(
                lengths_to_parent_indices(weights.to_numpy())[emit_indices]
            )
            columns = dict(
                zip(postings.schema.names, postings.columns), key=keys[emit_indices]
            )
            yield arrays.pack_shards(columns, keys[emit_indices], n_shards)

    def find_exclusive_shingles(shard: pa.Table) -> pa.Table:
        postings = arrays.unpack_shard(shard)
        keys = postings["key"].to_numpy()
        doc_ids = postings["doc_id"].to_numpy()
        _, doc_freq = _rank_and_count_duplicates(keys)
        _, n_in_cluster = _rank_and_count_duplicates(keys, postings["label"].to_numpy())
        exclusive = np.flatnonzero(
            (n_in_cluster == doc_freq) & (doc_freq <= COMMON_SHINGLE_THRESHOLD)
        )
        columns = {
            "doc_id": doc_ids[exclusive],
            "weight": postings["weight"].take(exclusive),
        }
        return pa.table(arrays.pack_shards(columns, doc_ids[exclusive], n_shards))

    def select_unmatchable(shard: pa.Table) -> pa.Table:
        counts = (
            pa.table(arrays.unpack_shard(shard))
            .group_by(["doc_id", "weight"])
            .aggregate([([], "count_all")])
        )
        weights = counts["weight"].to_numpy()
        n_exclusive = counts["count_all"].to_numpy()
        return counts.select(["doc_id"]).filter(
            (weights - n_exclusive) / weights < threshold
        )

    def group_by_shard(df: DataFrame) -> GroupedData:
        return repartition_by_keys(df, "shard").groupBy("shard")

    shingles = group_by_shard(
        candidates.mapInArrow(shard_by_shingle, PACKED_SHINGLE_SCHEMA)
    )
    exclusive_shingles = group_by_shard(
        shingles.applyInArrow(find_exclusive_shingles, PACKED_UNIQUE_WEIGHT_SCHEMA)
    )
    return exclusive_shingles.applyInArrow(select_unmatchable, "doc_id long")


def _rank_and_count_duplicates(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's zero-based rank within its group of equal rows, and the group's size."""
    order = np.lexsort(columns)
    _, lengths = runs(*(column[order] for column in columns))
    ranks = np.empty_like(order)
    counts = np.empty_like(order)
    ranks[order], counts[order] = arrays.ranges(0, lengths), np.repeat(lengths, lengths)
    return ranks, counts


def _find_edges(members: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Find edges ``a, b`` between labels by comparing each pivot block with each slice of a cell."""
    n_members, n_pivots, is_pivot = map(F.col, ["n_members", "n_pivots", "is_pivot"])
    block_id = _assign_partition(n_pivots, PIVOTS_PER_BLOCK)
    slice_id = _assign_partition(n_members, MEMBERS_PER_SLICE)
    block_ids = F.sequence(F.lit(0), F.ceil(n_pivots / PIVOTS_PER_BLOCK) - 1)
    slice_ids = F.sequence(F.lit(0), F.ceil(n_members / MEMBERS_PER_SLICE) - 1)
    member_tiles = F.transform(
        block_ids, lambda x: make_struct(block=x, slice=slice_id)
    )
    pivot_tiles = F.transform(slice_ids, lambda x: make_struct(block=block_id, slice=x))
    tile_assignments = members.select(
        "cell",
        "doc_id",
        "label",
        F.when(is_pivot, block_id).alias("own_block"),
        F.inline(
            F.when(is_pivot, F.array_union(member_tiles, pivot_tiles)).otherwise(
                member_tiles
            )
        ),
    )
    tile_keys = ["cell", "block", "slice"]
    tile_rows = salted_join(tile_assignments, bags, ["doc_id"]).select(
        *tile_keys,
        "label",
        "bag",
        F.col("own_block").eqNullSafe(F.col("block")).alias("is_pivot"),
    )
    tiles = repartition_by_keys(tile_rows, *tile_keys).groupBy(tile_keys)
    edges = tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold), "a long, b long"
    )
    n_partitions = 1 + get_shuffle_partitions(edges) // PARTITIONS_PER_LINK_TASK
    return store(
        edges.distinct()
        .coalesce(n_partitions)
        .mapInArrow(_contract_to_stars, "a long, b long")
    )


def _contract_to_stars(batches: Batches) -> Batches:
    """Link each label directly to the minimum label of its component within a chunk of edges.

    Connectivity is unchanged, but paths local to a task no longer need iterative joins.
    """
    for chunk in batched(batches, LINK_BATCHES):
        edges = pa.concat_batches(chunk)
        labels, endpoints = np.unique(
            [column.to_numpy() for column in edges.columns], return_inverse=True
        )
        nodes = np.arange(len(labels))
        parent = nodes.copy()
        while np.diff(roots := parent[endpoints], axis=0).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield pa.record_batch({"a": labels[parent], "b": labels}).filter(
            parent != nodes
        )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's pivots with its other rows and return at most one edge per row."""
    bags = tile["bag"].combine_chunks()
    weights = bags.value_lengths().to_numpy()
    shingles = bags.flatten().to_numpy()
    order = np.argsort(shingles)
    _, doc_freq = runs(shingles[order])
    is_shared = np.repeat(doc_freq > 1, doc_freq)
    row_ids = lengths_to_parent_indices(weights)[order[is_shared]]
    shingle_ids = lengths_to_parent_indices(doc_freq[doc_freq > 1])

    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    for pivot in np.flatnonzero(tile["is_pivot"].to_numpy()):
        if (labels == labels[0]).all():
            break
        in_pivot = np.zeros(len(doc_freq), bool)
        in_pivot[shingle_ids[row_ids == pivot]] = True
        overlap = np.bincount(row_ids[in_pivot[shingle_ids]], minlength=len(labels))
        is_similar = overlap / (weights + weights[pivot] - overlap) >= threshold
        is_similar[pivot] = True
        labels[np.isin(labels, labels[is_similar])] = labels[is_similar].min()
    is_relabelled = labels != initial_labels
    return pa.table({"a": labels[is_relabelled], "b": initial_labels[is_relabelled]})


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each label with the representative of its connected component in ``edges``."""
    if edges.isEmpty():
        return labels
    components = connected_components(edges, store_ids).toDF("label", "merged")
    joined = salted_join(labels, components, ["label"], "left")
    return store_ids(
        joined.select("doc_id", F.coalesce("merged", "label").alias("label"))
    )


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    """Map each document (``original``) to its cluster's minimum id (``label``), if they differ."""
    clusters = store_ids(
        labels.groupBy("label")
        .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    joined = salted_join(labels, clusters, ["label"], "inner", "n").filter(
        "doc_id != smallest"
    )
    return store_ids(joined.selectExpr("doc_id AS original", "smallest AS label"))
