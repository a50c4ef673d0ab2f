"""Exact similarity join for strings within edit distance two, without a cross join.

Each reference string is split into blocks. Two edits affect at most two blocks, so matching
strings are equal once those blocks are masked. Reference strings are indexed by a signature for
every pair of masked blocks, query strings generate every signature that could match, and only the
resulting candidate pairs are compared. The cost per string is linear in its length, and there are
no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2

# More blocks make each signature more selective, but produce more signatures per string.
N_BLOCKS = 6

# Query length minus reference length within the first and second masked block. Two edits in one
# block need no special case, as masking that block and an adjacent one covers them.
LENGTH_DELTAS = tuple(product((-1, 0, 1), repeat=2))


def join_within_two_edits(
    query_df: DataFrame, reference_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Match ``text`` to ``known_text`` within the join keys ``on``, adding ``edit_distance``.

    The distance counts code point insertions, deletions and substitutions. Both inputs should be
    deduplicated. A pair appears once per shared signature, so callers must aggregate the result.
    """
    candidates_df = _explode_signatures(query_df, "text", LENGTH_DELTAS).join(
        _explode_signatures(reference_df, "known_text", [(0, 0)]), [*on, "signature"]
    )
    distance = F.levenshtein("text", "known_text", MAX_EDITS)
    return (
        candidates_df.drop("signature")
        .withColumn("edit_distance", distance)
        .filter("edit_distance >= 0")
    )


def _explode_signatures(
    df: DataFrame, text_col: str, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    masks_sql = ", ".join(
        f"struct({i} AS i, {j} AS j, {delta_i} AS grown_i, {delta_j} AS grown_j)"
        for i, j in combinations(range(N_BLOCKS), 2)
        for delta_i, delta_j in length_deltas
    )
    text, length = F.col(text_col), F.col("_length")
    i, j, delta_i, delta_j = (F.col(name) for name in ("i", "j", "grown_i", "grown_j"))
    reference_length = length - delta_i - delta_j

    def block_start(block: Column) -> Column:
        return F.floor(block * reference_length / N_BLOCKS)

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(text, start + 1, end - start)

    signature = F.xxhash64(
        reference_length,
        i,
        j,
        slice_text(F.lit(0), block_start(i)),
        slice_text(block_start(i + 1) + delta_i, block_start(j) + delta_i),
        slice_text(block_start(j + 1) + delta_i + delta_j, length),
    )
    with_length_df = df.withColumn("_length", F.length(text).cast("bigint"))
    return with_length_df.selectExpr("*", f"inline(array({masks_sql}))").select(
        *df.columns, signature.alias("signature")
    )
