"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.reshape import make_struct, stack_structs
from cohortkit.operators.skew import salted_join
from cohortkit.sources.scratch import materialize


def connected_components(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` has columns ``a`` and ``b`` and should already be materialized. ``store`` materializes
    the result of each iteration.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the first-ranked node among itself and
    its neighbours, until no edges remain. Ranks are rehashed each time, so the graph shrinks by a
    constant factor even along chains, and completed components drop out immediately. The first
    iteration uses the natural sort order, so callers can save most of the work by making
    high-degree nodes sort first.
    """
    leader_maps = []
    for iteration in count():
        endpoints = stack_structs(
            edges,
            ["a", "b"],
            [make_struct(node=F.col("a")), make_struct(node=F.col("b"))],
        )
        min_priority = F.min(
            F.least(_node_priority("a", iteration), _node_priority("b", iteration))
        )
        leader_maps.append(
            store(endpoints.groupBy("node").agg(min_priority["node"].alias("leader")))
        )
        edges = store(
            _contract_edges(salted_join(endpoints, leader_maps[-1], ["node"]))
        )
        if edges.isEmpty():
            break
    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        resolved = salted_join(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = store(
            resolved.select("node", F.coalesce("final", "leader").alias("leader"))
        )
    return labels.toDF("node", "component")


def _node_priority(node_col: str, iteration: int) -> Column:
    return make_struct(
        draw=F.xxhash64(F.lit(iteration), node_col) if iteration else 0,
        node=F.col(node_col),
    )


def _contract_edges(endpoints: DataFrame) -> DataFrame:
    contracted = endpoints.groupBy("a", "b").agg(
        F.min("leader").alias("low"), F.max("leader").alias("high")
    )
    return (
        contracted.filter("low != high").selectExpr("low AS a", "high AS b").distinct()
    )
