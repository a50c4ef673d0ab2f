"""Test bipartite matching against brute force, and weighted record linkage of the service roll."""

import random
from collections import defaultdict
from math import log

import pyarrow as pa
import pytest

from cohortkit import ProjectArea
from cohortkit.operators import matching
from cohortkit.operators.matching import (
    ARC_COLUMNS,
    find_max_weight_matching,
    match_tangle,
)
from cohortkit.plans.roll import jobs, queries
from cohortkit.plans.roll.sql import ROLL_LINKS
from tests.support.compare import to_multiset, fetch_rows

ARCS_SCHEMA = "tail string, head string, weight double, to_pool boolean"
ID_COLUMN_SOURCES = {
    "moh_uid": "concordance",
    "msd_uid": "concordance",
    "swn_nbr": "swn",
}


def generate_random_arcs(seed):
    rng = random.Random(seed)
    targets = [f"{seed} prize {n}" for n in range(rng.randint(1, 7))]
    pools = {
        f"{seed} pool {n}": rng.sample(targets, rng.randint(1, len(targets)))
        for n in (1, 2)
    }
    arcs = [
        (pool, target, None, False)
        for pool, members in pools.items()
        for target in members
    ]
    for n in range(rng.randint(1, 8)):
        for head in rng.sample([*targets, *pools], rng.randint(1, 3)):
            weight = rng.choice([rng.uniform(-2, 9), 3.0, 5.0])
            arcs.append((f"{seed} seeker {n}", head, weight, head in pools))
    return arcs


def expand_arcs(arcs):
    """Return ``{source: {target: weight}}``, expanding each pool into its member targets."""
    edge_weights = defaultdict(dict)
    for source, pool, weight, _ in sorted(
        (arc for arc in arcs if arc[3]), key=lambda arc: arc[2]
    ):
        edge_weights[source] |= {
            target: weight for tail, target, *_ in arcs if tail == pool
        }
    for source, target, weight, to_pool in arcs:
        if weight is not None and not to_pool:
            edge_weights[source][target] = weight
    return edge_weights


def brute_force_max_weight(adjacency):
    """Return the maximum total weight over all assignments.

    A target is dropped from the search state once no later source has an edge to it.
    """
    last_source_idx = {
        target: idx for idx, candidates in enumerate(adjacency) for target in candidates
    }
    best_totals = {frozenset(): 0.0}
    for idx, candidates in enumerate(adjacency):
        next_totals = defaultdict(float)
        for assigned, total in best_totals.items():
            for target, weight in [
                (None, 0),
                *(x for x in candidates.items() if x[0] not in assigned),
            ]:
                state = frozenset(
                    x for x in (*assigned, target) if last_source_idx.get(x, -1) > idx
                )
                next_totals[state] = max(next_totals[state], total + weight)
        best_totals = next_totals
    return max(best_totals.values())


def assert_optimal(pairs, edge_weights):
    assert (
        len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
        == len(pairs)
    )
    assert all(
        weight == pytest.approx(edge_weights[source][target])
        for source, target, weight in pairs
    )
    sorted_adjacency = sorted(
        edge_weights.values(), key=lambda candidates: min(candidates, default=0)
    )
    assert sum(pair[2] for pair in pairs) == pytest.approx(
        brute_force_max_weight(sorted_adjacency)
    )


def test_component_solver_matches_brute_force():
    for seed in range(1500):
        arcs = generate_random_arcs(seed)
        pairs = match_tangle(
            pa.Table.from_pylist([dict(zip(ARC_COLUMNS, arc)) for arc in arcs])
        )
        assert_optimal(
            [tuple(pair.values()) for pair in pairs.to_pylist()], expand_arcs(arcs)
        )


def test_graph_pruning_preserves_optimality(shuffling_spark):
    arcs_by_seed = {str(seed): generate_random_arcs(seed) for seed in range(600)}
    arcs_df = shuffling_spark.createDataFrame(
        sum(arcs_by_seed.values(), []), ARCS_SCHEMA
    )
    pairs_by_seed = defaultdict(list)
    for pair in find_max_weight_matching(arcs_df).collect():
        pairs_by_seed[pair.seeker.split()[0]].append(pair)
    for seed, arcs in arcs_by_seed.items():
        assert_optimal(pairs_by_seed[seed], expand_arcs(arcs))


def test_skewed_targets_and_large_pools_are_pruned_before_solving(spark, monkeypatch):
    edge_counts = []
    original_components = matching.connected_components
    monkeypatch.setattr(
        matching,
        "connected_components",
        lambda df: edge_counts.append(df.count()) or original_components(df),
    )
    ids_df = spark.range(50_000)
    skewed_target_df = ids_df.selectExpr(
        "'s' || id", "'prize'", "double(1 + id % 100)", "false"
    )
    pool_members_df = ids_df.selectExpr("'pool'", "'p' || id", "double(NULL)", "false")
    to_pool_df = spark.range(3).selectExpr("'t' || id", "'pool'", "2D", "true")
    pairs_df = find_max_weight_matching(
        skewed_target_df.union(pool_members_df).union(to_pool_df).toDF(*ARC_COLUMNS)
    )
    assert to_multiset(pairs_df.select("weight")) == to_multiset(
        [(100,), (2,), (2,), (2,)]
    ) and edge_counts == [6]


def compute_reference_weights(release_dir):
    uids_by_identifier = defaultdict(set)
    for column, dataset in ID_COLUMN_SOURCES.items():
        query = f"SELECT {column}, uid FROM id_crosswalk WHERE dataset = '{dataset}'"
        for value, uid in fetch_rows(release_dir, f"{query} AND {column} NOTNULL"):
            uids_by_identifier[column, value].add(uid)
    [(n_people,)] = fetch_rows(
        release_dir, "SELECT count(DISTINCT uid) FROM id_crosswalk"
    )
    rows = fetch_rows(
        release_dir, "SELECT DISTINCT moh_uid, msd_uid, swn_nbr FROM service_roll"
    )
    candidates = {
        row: [uids_by_identifier[pair] for pair in zip(ID_COLUMN_SOURCES, row)]
        for row in rows
    }
    n_agreeing = sum(bool(a & b & c) for a, b, c in candidates.values())
    n_tested = [
        sum(bool(x[k] and x[k - 1] & x[k - 2]) for x in candidates.values())
        for k in range(3)
    ]
    reliabilities = [(n_agreeing + 1) / (n + 2) for n in n_tested]

    def compute_weight(uid, uid_sets):
        likelihood_ratios = [
            (r * n_people / len(x) if uid in x else 1 - r)
            for r, x in zip(reliabilities, uid_sets)
            if x
        ]
        return sum(map(log, likelihood_ratios))

    return {
        row: {uid: compute_weight(uid, x) for uid in set.union(*x)}
        for row, x in candidates.items()
    }


@pytest.mark.parametrize("release", ["sample_dir", "awkward_dir", "empty_dir"])
def test_weighted_linkage_matches_reference_implementation(
    shuffling_spark, request, release, tmp_path
):
    release_dir = request.getfixturevalue(release)
    rows = queries.roll_weighted_linkage(
        shuffling_spark, release_dir, str(tmp_path)
    ).collect()
    edge_weights = compute_reference_weights(release_dir)
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*ids, len(candidates), max(candidates.values(), default=None))
        for ids, candidates in edge_weights.items()
    )
    links = [row for row in rows if row.uid is not None]
    assert_optimal([(row[:3], row.uid, row.link_weight) for row in links], edge_weights)
    accepted_uids = {uid for uid, _ in fetch_rows(release_dir, ROLL_LINKS)}
    assert all(row.recovered == (row.uid not in accepted_uids) for row in links)
    assert all(row[-2:] == (None, None) for row in rows if row.uid is None)
    area = ProjectArea(shuffling_spark, str(tmp_path))
    assert to_multiset(area.read(jobs.WEIGHTED_LINKS_TABLE)) == to_multiset(links)
    assert not area.has(jobs.LINKS_TABLE)


def test_true_links_are_recovered_despite_placeholder_ids(spark, release_of):
    def make_noisy_health_id(uid):
        """Return a placeholder ID for a third of rows, and the next row's ID for a tenth of the rest."""
        return 0 if uid % 3 == 0 else uid + (uid % 100 < 10)

    uids = range(1, 3001)
    crosswalk = [
        dict(
            uid=uid,
            dataset=dataset,
            moh_uid=uid * (uid % 7 > 0),
            msd_uid=uid,
            swn_nbr=uid,
        )
        for uid in uids
        for dataset in ("concordance", "swn")
    ]
    roll = [
        dict(
            moh_uid=make_noisy_health_id(uid),
            msd_uid=uid,
            swn_nbr=uid if uid % 5 else None,
        )
        for uid in uids
    ]
    release = release_of(id_crosswalk=crosswalk, service_roll=roll)
    recovered = (
        queries.roll_weighted_linkage(spark, release).filter("recovered = 1").collect()
    )
    assert len(recovered) > 1000
    assert sum(row.uid == row.msd_uid for row in recovered) / len(recovered) >= 0.99
