"""Weighted record linkage: score candidates by id agreement and match them to rows one-to-one.

An id that maps to ``c`` of the crosswalk's ``N`` people, in a column that is correct with
probability ``r``, adds ``ln(r N / c)`` to the weight of each of them and ``ln(1 - r)`` to that of
anyone else. This recovers rows that the accept rule rejects for one incorrect or shared id.

Candidates from a row's widest id (the one with the highest fan-out) are pooled, not enumerated
per row. They all have the same weight unless another of the row's ids also matches them, so a
placeholder id cannot cause a many-to-many join explosion.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import all_of, any_of, case_when, total
from cohortkit.operators.matching import find_max_weight_matching
from cohortkit.operators.reshape import (
    append,
    make_struct,
    select_fields,
    stack_structs,
)
from cohortkit.operators.skew import salted_join
from cohortkit.plans.roll.crosswalk import ROUTE_ID_KEY, Crosswalk
from cohortkit.plans.roll.profile import ID_COLUMNS
from cohortkit.sources.scratch import materialize

ID_COLUMN_NAMES = list(ID_COLUMNS.values())


class WeightedLinkage(NamedTuple):
    """The ``reliabilities`` of the id columns, and the distinct roll ``rows`` with their links."""

    reliabilities: DataFrame
    rows: DataFrame


def link(
    annotated_rows: DataFrame, crosswalk: Crosswalk, n_people: int
) -> WeightedLinkage:
    """Match roll rows annotated with crosswalk statistics to the crosswalk's ``n_people`` people.

    Every row gets ``n_candidates`` and ``best_weight``; matched rows also get ``uid`` and
    ``link_weight``. The links form a maximum-weight one-to-one matching.
    """
    rows = annotated_rows.select(
        *ID_COLUMN_NAMES, *(f"{route}_people" for route in ID_COLUMNS)
    )
    widest = crosswalk.widest()
    candidates = materialize(crosswalk.listed_people(rows, widest["people"] == 1))
    route_matches = {route: F.col(f"{route}_copies") > 0 for route in ID_COLUMNS}
    reliabilities = materialize(_estimate_reliabilities(candidates, route_matches))
    reliability_by_route = {
        row.id_type: row.reliability for row in reliabilities.collect()
    }

    def compute_weight(is_match: Mapping[str, Column]) -> Column:
        terms = []
        for route, reliability in reliability_by_route.items():
            n_matches = F.col(f"{route}_people")
            agreement_weight = F.log(
                F.try_divide(F.lit(reliability * n_people), n_matches)
            )
            term = F.when(n_matches == 0, 0.0).when(is_match[route], agreement_weight)
            terms.append(term.otherwise(log(1 - reliability)))
        return total(terms)

    is_widest = {route: widest["route"] == route for route in ID_COLUMNS}
    candidates = candidates.withColumn("weight", compute_weight(route_matches))
    candidate_stats = candidates.groupBy(_row_key()).agg(
        F.count("*").alias("n_listed"),
        F.count_if(any_of(is_widest[x] & route_matches[x] for x in ID_COLUMNS)).alias(
            "n_on_widest"
        ),
        F.max("weight").alias("best_listed"),
    )
    n_pool_only = widest["people"] - F.zeroifnull("n_on_widest")
    scored_rows = rows.select("*", _row_key()).join(candidate_stats, "seeker", "left")
    scored_rows = materialize(
        scored_rows.select(
            *ID_COLUMN_NAMES,
            "seeker",
            widest["route"].alias("route"),
            case_when((is_widest[x], F.col(c)) for x, c in ID_COLUMNS.items()).alias(
                "id_value"
            ),
            (F.zeroifnull("n_listed") + n_pool_only).cast("int").alias("n_candidates"),
            F.when(n_pool_only > 0, compute_weight(is_widest)).alias("weight"),
            "best_listed",
        )
    )
    matches = find_max_weight_matching(
        _build_candidate_edges(candidates, scored_rows, crosswalk)
    ).selectExpr("seeker", "bigint(prize) AS uid", "weight AS link_weight")
    linked = scored_rows.join(matches, "seeker", "left")
    best_weight = F.greatest("best_listed", "weight").alias("best_weight")
    columns = *ID_COLUMN_NAMES, "n_candidates", best_weight, "uid", "link_weight"
    return WeightedLinkage(reliabilities, linked.select(*columns))


def _estimate_reliabilities(
    candidates: DataFrame, route_matches: Mapping[str, Column]
) -> DataFrame:
    """Estimate each id's agreement rate where the other two agree, with Laplace smoothing."""
    conditions = {"n_agreeing": all_of(route_matches.values())}
    for route in ID_COLUMNS:
        others_agree = all_of(
            is_match for other, is_match in route_matches.items() if other != route
        )
        conditions[route] = (F.col(f"{route}_people") > 0) & others_agree
    counts = (
        candidates.groupBy(ID_COLUMN_NAMES)
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )
    tested_counts = (
        make_struct(id_type=route, n_tested=F.col(route)) for route in ID_COLUMNS
    )
    reliability = (F.col("n_agreeing") + 1) / (F.col("n_tested") + 2)
    return stack_structs(counts, ["n_agreeing"], tested_counts).select(
        "id_type", "n_tested", "n_agreeing", reliability.alias("reliability")
    )


def _build_candidate_edges(
    candidates: DataFrame, scored_rows: DataFrame, crosswalk: Crosswalk
) -> DataFrame:
    """Build row-to-person, row-to-pool and pool-to-person edges, with one pool per widest id."""
    pooled_rows = scored_rows.filter("weight > 0")
    # A non-positive edge is only needed to stop its row from matching that person through a pool.
    direct_edges = append(
        candidates.filter("weight > 0").select("*", _row_key()),
        candidates.filter("weight <= 0")
        .select("*", _row_key())
        .join(pooled_rows, "seeker", "left_semi"),
    )
    pool_members = salted_join(
        crosswalk.links,
        materialize(pooled_rows.select(ROUTE_ID_KEY).distinct()),
        ROUTE_ID_KEY,
    )
    person_node = F.col("uid").cast("string")
    pool_node = F.concat_ws(" ", *ROUTE_ID_KEY)
    edge_fields = {"tail": F.col("seeker"), "weight": F.col("weight")}
    return append(
        select_fields(
            direct_edges, {**edge_fields, "head": person_node, "to_pool": False}
        ),
        select_fields(pooled_rows, {**edge_fields, "head": pool_node, "to_pool": True}),
        select_fields(
            pool_members, {"tail": pool_node, "head": person_node, "to_pool": False}
        ),
    )


def _row_key() -> Column:
    return F.to_json(F.struct(*ID_COLUMN_NAMES)).alias("seeker")
