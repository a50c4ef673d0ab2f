"""Test bootstrap confidence intervals against nominal coverage and in-memory resampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.bootstrap import (
    compute_percentile_intervals,
    compute_replicate_sums,
)
from cohortkit.plans.outcomes import intervals, queries
from cohortkit.plans.outcomes.sql import ANNUAL_OUTCOMES
from cohortkit.plans.roll.sql import ROLL_LINKS, ROLL_RECALL_BY_SOURCE
from tests.support.compare import to_multiset, fetch_rows


def compute_mean_intervals(df, seed=1, **options):
    values = {"size": F.lit(1), "total": F.col("x")}
    sums_df = compute_replicate_sums(df, "id", ["sample"], values, seed, **options)
    means_df = sums_df.withColumn("value", F.try_divide("total", "size"))
    return compute_percentile_intervals(means_df, ["sample"])


def assert_interval_close(result, replicates):
    low, high = np.percentile(replicates, [2.5, 97.5])
    assert (result.ci_low, result.ci_high) == pytest.approx(
        (low, high), abs=0.15 * (high - low)
    )


def test_intervals_achieve_nominal_coverage(spark):
    samples_df = spark.range(600 * 200).selectExpr(
        "id", "id % 600 sample", "pmod(hash(id), 101) x"
    )
    intervals_df = compute_mean_intervals(samples_df, n_replicates=401)
    coverage = intervals_df.agg(
        F.avg(F.expr("int(50 BETWEEN ci_low AND ci_high)"))
    ).first()[0]
    assert coverage == pytest.approx(0.95, abs=0.025)


def test_results_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id", "nullif(id % 3, 0) AS sample", "id % 97 AS x"
    )
    baseline = sorted(map(repr, compute_mean_intervals(df.coalesce(1)).collect()))
    assert (
        sorted(map(repr, compute_mean_intervals(df.repartition(7, "x")).collect()))
        == baseline
    )
    assert sorted(map(repr, compute_mean_intervals(df, seed=2).collect())) != baseline


def test_row_weights_follow_poisson_distribution(spark):
    df = spark.range(3).withColumn("x", F.lit(1))
    sums_df = compute_replicate_sums(
        df, "id", ["id"], {"weight": F.col("x")}, 5, n_replicates=1000
    )
    counts_df = (
        sums_df.filter("replicate > 0").groupBy("id", "weight").count().drop("id")
    )
    assert to_multiset(counts_df) == to_multiset(
        list(zip(range(7), [368, 368, 184, 61, 15, 3, 1])) * 3
    )


def test_sample_intervals_match_in_memory_resampling(spark, sample_dir):
    rows = queries.recall_and_gap_intervals(spark, sample_dir).collect()
    results_by_key = {row[:3]: row for row in rows}
    rng = np.random.default_rng(0)
    [(n_members,)] = fetch_rows(
        sample_dir, f"SELECT count(DISTINCT uid) FROM ({ROLL_LINKS})"
    )
    for source, _, n_found, _, recall in fetch_rows(sample_dir, ROLL_RECALL_BY_SOURCE):
        result = results_by_key.pop(("recall", source, None))
        assert (result.n_people, result.estimate) == (n_members, pytest.approx(recall))
        if 30 <= n_found <= n_members - 30:
            assert_interval_close(
                result, rng.binomial(n_members, recall, 20_000) / n_members
            )

    columns = ", ".join(f"{name}::DOUBLE" for name in intervals.OUTCOME_SCALE_FACTORS)
    query = f"SELECT ref_year, age, is_former, {columns} FROM ({ANNUAL_OUTCOMES}) WHERE age NOTNULL"
    outcomes = np.array(fetch_rows(sample_dir, query), float)
    for year in (2019, 2021):
        for column_index, outcome_name in enumerate(
            intervals.OUTCOME_SCALE_FACTORS, start=3
        ):
            people = outcomes[
                (outcomes[:, 0] == year) & ~np.isnan(outcomes[:, column_index])
            ]
            age_groups = np.unique(people[:, 1], return_inverse=True)[1]

            def compute_age_adjusted_gap(indices):
                groups = age_groups[indices]
                values = people[indices, column_index]
                means = np.bincount(groups, values) / np.maximum(np.bincount(groups), 1)
                return (values - means[groups])[people[indices, 2] == 1].mean()

            result, n = results_by_key.pop(("gap", outcome_name, year)), len(people)
            assert (result.n_people, result.estimate) == (
                n,
                pytest.approx(compute_age_adjusted_gap(np.arange(n))),
            )
            assert_interval_close(
                result,
                [
                    compute_age_adjusted_gap(rng.integers(n, size=n))
                    for _ in range(4000)
                ],
            )
    assert not results_by_key


def test_empty_release_returns_only_null_gap_estimates(spark, empty_dir):
    result_df = queries.recall_and_gap_intervals(spark, empty_dir).drop(
        "item", "ref_year"
    )
    assert to_multiset(result_df) == to_multiset([("gap", 0, None, None, None)] * 8)
