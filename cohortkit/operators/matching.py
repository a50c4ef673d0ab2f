"""Exact maximum-weight bipartite matching.

The input is a table of arcs from ``tail`` to ``head``, both string node IDs. A weighted arc links a
source node (``seeker``) to a target node (``prize``) or, if ``to_pool`` is set, to a pool of
targets. An arc with a null ``weight`` links a pool to one of its members. An arc to a pool applies
to every member that the source has no direct arc to, so fully connecting a thousand sources to a
thousand targets takes two thousand arcs instead of a million.

Most pairs are resolved by aggregation, and arcs at high-degree targets and pools are pruned without
losing optimality. The remainder is split into connected components, each solved in a single task.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.flags import flag
from cohortkit.operators.components import connected_components
from cohortkit.operators.reshape import append, make_struct, stack_structs
from cohortkit.operators.skew import N_SALTS, salted_join
from cohortkit.sources.scratch import materialize

ARC_COLUMNS = ["tail", "head", "weight", "to_pool"]
PAIRS_SCHEMA = pa.schema(
    {"seeker": pa.string(), "prize": pa.string(), "weight": pa.float64()}
)
# The solver quantises weights to integer multiples of this, so rounding errors cannot accumulate.
RESOLUTION = 2.0**-40


def find_max_weight_matching(arcs: DataFrame) -> DataFrame:
    """Return the matched pairs as ``seeker, prize, weight``. Non-positive weights never match."""
    arcs = materialize(arcs.select(ARC_COLUMNS))
    dominant_pairs = materialize(_find_dominant_pairs(arcs))
    unmatched = salted_join(
        arcs, dominant_pairs.select(F.col("prize").alias("head")), ["head"], "left_anti"
    )
    unmatched = unmatched.join(
        dominant_pairs, F.col("tail") == F.col("seeker"), "left_anti"
    )
    pruned = materialize(_prune_arcs(materialize(unmatched)))
    if pruned.isEmpty():
        return dominant_pairs
    components = connected_components(pruned.selectExpr("head AS a", "tail AS b"))
    by_component = salted_join(
        pruned, components.toDF("tail", "tangle"), ["tail"]
    ).groupBy("tangle")
    return dominant_pairs.union(
        by_component.applyInArrow(match_tangle, dominant_pairs.schema.toNullable())
    )


def match_tangle(arcs: pa.Table) -> pa.Table:
    """Solve one connected component as a min-cost flow problem, adding one source at a time."""
    weights_by_source = defaultdict(dict)
    pools = defaultdict(list)
    for arc in arcs.sort_by([("tail", "ascending"), ("head", "ascending")]).to_pylist():
        if arc["weight"] is None:
            pools[arc["tail"]].append(arc["head"])
        else:
            weights_by_source[arc["tail"]][arc["head"]] = arc["weight"]
    network = _ResidualNetwork(
        {pool: dict.fromkeys(members, 0) for pool, members in pools.items()}
    )
    for seeker in sorted(
        weights_by_source, key=lambda node: -max(weights_by_source[node].values())
    ):
        weights = weights_by_source[seeker]
        # Expand a pool into direct arcs if this source has a lower weight for one of its members.
        for pool in sorted(
            filter(pools.__contains__, weights), key=weights.get, reverse=True
        ):
            if any(
                weights[head] < weights[pool] and network.joins(pool, head)
                for head in weights
            ):
                weights |= {**dict.fromkeys(pools[pool], weights.pop(pool)), **weights}
        network.take_in(
            seeker,
            {head: -round(w / RESOLUTION) for head, w in weights.items() if w > 0},
        )
    matched_members = {
        pool: network.served_by(pool, members) for pool, members in pools.items()
    }
    pairs = [
        (seeker, matched_members[head].pop() if head in pools else head, weights[head])
        for seeker, weights in weights_by_source.items()
        for head in network.served_by(seeker, weights)
    ]
    return pa.Table.from_pylist(
        [dict(zip(PAIRS_SCHEMA.names, pair)) for pair in pairs], PAIRS_SCHEMA
    )


class _ResidualNetwork:
    """Unit-capacity residual graph. Saturated arcs are reversed; free sinks have no outgoing arcs."""

    def __init__(self, costs: dict[str, dict[str, int]]) -> None:
        self.costs = defaultdict(dict, costs)
        self.potentials = defaultdict(int)

    def joins(self, u: str, v: str) -> bool:
        return v in self.costs[u] or u in self.costs[v]

    def served_by(self, tail: str, heads: Iterable[str]) -> list[str]:
        return [head for head in heads if tail in self.costs[head]]

    def take_in(self, seeker: str, costs: dict[str, int]) -> None:
        """Add a source node and augment along the shortest path to a free sink.

        Each source has a zero-cost dummy sink, which represents leaving it unmatched.
        """
        self.costs[seeker] = {(seeker,): 0, **costs}
        potentials = self.potentials
        potentials[seeker] = max(
            potentials[head] - cost for head, cost in self.costs[seeker].items()
        )
        heap = [(0, True, 0, seeker, None)]
        visited = {}
        tiebreaker = count(1)
        while True:
            distance, _, _, node, predecessor = heapq.heappop(heap)
            if node in visited:
                continue
            visited[node] = distance, predecessor
            if not self.costs[node]:
                break
            for head, cost in self.costs[node].items():
                new_distance = distance + cost + potentials[node] - potentials[head]
                heapq.heappush(
                    heap,
                    (
                        new_distance,
                        bool(self.costs[head]),
                        next(tiebreaker),
                        head,
                        node,
                    ),
                )
                if new_distance == distance and not self.costs[head]:
                    break
        for visited_node, (node_distance, _) in visited.items():
            potentials[visited_node] += node_distance - distance
        while (predecessor := visited[node][1]) is not None:
            self.costs[node][predecessor] = -self.costs[predecessor].pop(node)
            node = predecessor


def _find_dominant_pairs(arcs: DataFrame) -> DataFrame:
    """Return pairs whose weight is at least the sum of the next-best weights at both endpoints."""
    pool_max_weights = (
        arcs.filter("to_pool").groupBy("head").max("weight").toDF("tail", "weight")
    )
    member_arcs = arcs.filter(F.isnull("weight")).drop("weight")
    indirect_arcs = salted_join(member_arcs, materialize(pool_max_weights), ["tail"])
    positive_arcs = arcs.filter("weight > 0")

    def select_top_arcs(df: DataFrame, endpoint_col: str) -> DataFrame:
        window = Window.partitionBy(endpoint_col).orderBy(
            F.desc("weight"), "tail", "head"
        )
        return (
            df.withColumn("rank", F.row_number().over(window))
            .filter("rank <= 2")
            .withColumn(f"next_for_{endpoint_col}", F.lead("weight", 1, 0).over(window))
            .filter("rank = 1 AND NOT to_pool")
        )

    top_by_head = select_top_arcs(
        positive_arcs.unionByName(indirect_arcs.filter("weight > 0")), "head"
    )
    return (
        select_top_arcs(positive_arcs, "tail")
        .join(top_by_head.select("tail", "head", "next_for_head"), ["tail", "head"])
        .filter("weight >= next_for_tail + next_for_head")
        .selectExpr("tail AS seeker", "head AS prize", "weight")
    )


def _prune_arcs(arcs: DataFrame) -> DataFrame:
    """Drop arcs that are not needed for an optimal matching.

    Among sources that compete for only one head, keep as many as that head's capacity, ranked by
    gain over their best uncontested arc. For each pool, keep at most as many uncontested members as
    the pool has incoming arcs.
    """
    is_member = F.isnull("weight")
    endpoints = stack_structs(
        arcs,
        [],
        [
            make_struct(node=F.col("head"), n_wanting=1, n_prizes=0),
            make_struct(node=F.col("tail"), n_wanting=0, n_prizes=flag(is_member)),
        ],
    )
    degrees = endpoints.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("n_wanting", "n_prizes"))
    )
    degrees = materialize(degrees.filter("n_wanting > 0"))
    head_degrees = degrees.withColumnRenamed("node", "head")
    arcs_with_degrees = salted_join(arcs, head_degrees, ["head"], "inner", "n_wanting")
    is_contested = F.col("to_pool") | (F.col("n_wanting") > 1)
    tail_window = Window.partitionBy("tail")
    fallback_weight = F.greatest(
        F.max(F.when(~is_contested, F.col("weight"))).over(tail_window), F.lit(0)
    )
    weighted_arcs = arcs_with_degrees.filter(
        ~is_member & (~F.col("to_pool") | (F.col("n_prizes") > 0))
    ).select(
        *ARC_COLUMNS,
        F.when(
            is_contested & (F.count_if(is_contested).over(tail_window) == 1),
            F.col("head"),
        ).alias("crowd"),
        (F.col("weight") - fallback_weight).alias("gain"),
        F.greatest("n_prizes", F.lit(1)).alias("room"),
    )
    member_arcs = salted_join(
        arcs_with_degrees.filter(is_member),
        degrees.selectExpr("node AS tail", "n_wanting AS room"),
        ["tail"],
    ).select(*ARC_COLUMNS, F.when(~is_contested, F.col("tail")).alias("crowd"), "room")
    group_key = F.when(F.isnull("crowd"), F.array("tail", "head")).otherwise(
        F.array("crowd")
    )
    pruned = append(weighted_arcs, member_arcs)
    # Take the top k within each salt first, so no task has to sort an entire skewed group.
    for salt in (F.pmod(F.xxhash64("tail", "head"), F.lit(N_SALTS)), F.lit(0)):
        rank_window = Window.partitionBy(group_key, is_member, salt).orderBy(
            F.desc("gain"), "tail", "head"
        )
        pruned = pruned.withColumn("rank", F.row_number().over(rank_window)).filter(
            "rank <= room"
        )
    return pruned.select(ARC_COLUMNS)
