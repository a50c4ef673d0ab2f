"""Tests that skewed keys are spread across tasks and plans avoid redundant scans and shuffles."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortkit import Release
from cohortkit.operators import skew
from cohortkit.operators.medians import compute_exact_medians
from cohortkit.operators.skew import (
    count_copies,
    many_to_many_join,
    repeat_rows,
    salted_join,
)
from cohortkit.plans.disability import queries as disability
from cohortkit.plans.outcomes import assembly, exposure, summary
from cohortkit.plans.qualifications import queries as qualifications
from cohortkit.plans.roll import queries as roll
from cohortkit.plans.service import queries as service
from cohortkit.plans.service.payroll import PAYROLL_END, PAYROLL_START
from cohortkit.plans.service.rules import DEFAULT_RULES
from cohortkit.sources.corrections import compute_bucket_digests, in_buckets
from cohortkit.sources.scratch import materialize
from tests.support.compare import to_multiset
from tests.support.plans import get_executed_plan, get_max_partition_fraction
from tests.support.rows import make_payroll_row

QUARTER_START_DATES = [date(2021, month, 1) for month in (1, 4, 7, 10)]


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large tables: many partitions and no automatic broadcasts."""
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "maxMetadataStringLength": "2000",
        "adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


@pytest.fixture
def earners(spark, release_of):
    """Return a release of 500 residents over four quarters, each paid once in the last quarter."""
    uids = range(1, 501)
    unbounded_spells = [dict(start_date=date.min, end_date=date.max)]
    release_dir = release_of(
        person_details=[
            dict(uid=uid, resident_spells=unbounded_spells) for uid in uids
        ],
        person_quarters=[
            dict(uid=uid, quarter_start=start)
            for uid in uids
            for start in QUARTER_START_DATES
        ],
        payroll=[make_payroll_row(uid, "2021-11-30", uid) for uid in uids],
    )
    return Release(spark, release_dir)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster, how):
    df = cluster.range(3000).selectExpr(
        "nullif(id % 250 * (id % 3), 7) AS k", "id % 90 AS v"
    )
    lookup_df = cluster.range(600).selectExpr("nullif(id % 400, 9) AS k", "id AS fact")
    assert to_multiset(salted_join(df, lookup_df, ["k"], how)) == to_multiset(
        df.join(lookup_df, "k", how)
    )


def test_salted_join_preserves_unhashable_columns(cluster):
    df = cluster.range(30).selectExpr("id % 3 AS k", "array(map('a', id)) AS tags")
    joined_df = salted_join(df, cluster.range(1).toDF("k"), ["k"])
    assert sorted(row.tags[0]["a"] for row in joined_df.collect()) == list(
        range(0, 30, 3)
    )


@pytest.mark.parametrize(
    ("key", "value"),
    [("0", "id"), ("NULL", "id"), ("0", "0")],
    ids=["one key", "null key", "copies of one row"],
)
def test_salted_join_spreads_hot_key_across_partitions(cluster, key, value):
    df = cluster.range(0, 30_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {key}, id) AS k", f"{value} AS v"
    )
    counts_df = df.groupBy("k").count()
    # Always true, but referencing the right side stops the optimiser from eliminating the join.
    keep_join_filter = "count IS DISTINCT FROM 0"
    assert (
        get_max_partition_fraction(
            df.join(counts_df, "k", "left").filter(keep_join_filter)
        )
        > 0.33
    )
    assert (
        get_max_partition_fraction(
            salted_join(df, counts_df, ["k"], "left").filter(keep_join_filter)
        )
        < 0.08
    )


def test_many_to_many_join_handles_skew_on_either_side(cluster):
    ids_df = cluster.range(0, 30_000, numPartitions=32)
    left_df = ids_df.selectExpr("if(id % 3 = 0, 1, id) AS k", "id AS a")
    right_df = ids_df.selectExpr("if(id % 3 = 0, 2, id) AS k", "id AS b")
    joined_df = many_to_many_join(left_df, right_df, ["k"])
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "k"))
    assert get_max_partition_fraction(joined_df) < 0.08


def test_salted_join_rejects_mismatched_join_key_types(cluster):
    with pytest.raises(TypeError):
        salted_join(cluster.range(3), cluster.range(3).selectExpr("int(id)"), ["id"])


def test_repeat_rows_inverts_count_copies_and_spreads_large_counts(cluster):
    counts = [(n, n) for n in (1, 2, 1024, 1025, 2_000_003)]
    counts_df = cluster.createDataFrame([(0, 0), *counts], "k int, n_copies bigint")
    repeated_df = repeat_rows(counts_df).drop("n_copies")
    assert to_multiset(count_copies(repeated_df)) == to_multiset(counts)
    assert get_max_partition_fraction(repeated_df) < 0.08


def test_salted_join_with_precomputed_counts_scans_input_once(cluster):
    df = cluster.range(0, 30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    joined_df = salted_join(
        df, materialize(df.groupBy("k").count()), ["k"], "inner", "count"
    )
    assert get_executed_plan(joined_df).count("Range") == 1
    assert get_max_partition_fraction(joined_df) < 0.08


def test_exact_medians_match_builtin_median(cluster):
    df = cluster.range(20_001).selectExpr(
        "struct(nullif(id % 3 * (id % 4), 1) AS part) AS k",
        "nullif(CAST(xxhash64(id) % 5000 * (id % 2) + id % 4 AS decimal(12, 2)), 7) AS v",
    )
    assert to_multiset(compute_exact_medians(df, "k", "v")) == to_multiset(
        df.groupBy("k").agg(F.median("v"))
    )


@pytest.mark.parametrize(
    "query", [roll.roll_link_checks, disability.support_need_levels]
)
def test_chained_joins_scan_each_input_at_most_twice_without_broadcasts(
    cluster, sample_dir, query
):
    result_df = query(cluster, sample_dir)
    result_df.collect()
    final_plan, _ = get_executed_plan(result_df).split("== Initial Plan ==")
    assert (
        max(Counter(re.findall(r"Location: \w+\(.*?\)\[(.*?)\]", final_plan)).values())
        <= 2
    )


def test_streaming_salted_join_spreads_hot_key_without_broadcast(cluster):
    source_df = materialize(cluster.range(3000).selectExpr("0L AS k", "id"))
    source_dir = source_df.inputFiles()[0].rpartition("/")[0]
    stream_df = cluster.readStream.schema(source_df.schema).parquet(source_dir)
    writer = salted_join(stream_df, cluster.range(5).toDF("k"), ["k"]).writeStream
    batch_stats = []
    writer.foreachBatch(
        lambda batch_df, _: batch_stats.extend(
            [batch_df.count(), get_max_partition_fraction(batch_df)]
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batch_stats[0] == 3000 and batch_stats[1] < 0.2


def test_time_at_risk_scans_payroll_once_and_avoids_joins_on_uid(spark, sample_dir):
    release = Release(spark, sample_dir)
    plan = get_executed_plan(
        exposure.build_time_at_risk(release, PAYROLL_START, PAYROLL_END, DEFAULT_RULES)
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*employer_id", plan)) == 1
    assert not re.search(r"Join \[uid", plan)


def test_refresh_does_not_broadcast_small_person_tables(earners, area):
    assert "BroadcastHashJoin [uid" not in get_executed_plan(
        assembly.build_analysis_table(earners)
    )
    assembly.write_analysis_table(earners, area)
    refreshed_df = assembly.refresh_quarters(earners, area, QUARTER_START_DATES[-1:])
    assert "Broadcast" not in get_executed_plan(refreshed_df)
    assert to_multiset(refreshed_df.groupBy("refresh_action").count()) == to_multiset(
        [("kept", 1500), ("unchanged", 500)]
    )


def test_summary_does_not_broadcast_small_earner_tables(earners):
    summary_df = summary.summarise(earners)
    assert "BroadcastHashJoin [uid" not in get_executed_plan(summary_df)
    totals_df = summary_df.filter("breakdown = 'total' AND n_earners > 0")
    assert to_multiset(
        totals_df.select("n_earners", "median_earnings", "n_employers")
    ) == to_multiset([(500, 250.5, 1)])


def test_analysis_table_partition_count_scales_without_changing_rows(
    earners, monkeypatch
):
    expected = to_multiset(assembly.build_analysis_table(earners))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    analysis_df = assembly.build_analysis_table(earners)
    assert to_multiset(analysis_df) == expected
    partition_sizes = Counter(
        row.task
        for row in analysis_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 20 and max(partition_sizes.values()) < 200


def test_bucket_digests_partially_aggregate_hot_key_before_shuffle(cluster):
    facts_df = cluster.range(0, 30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) uid", "id"
    )
    digests_df = compute_bucket_digests(facts_df)
    assert (
        "partial_sum" in get_executed_plan(digests_df)
        and get_max_partition_fraction(digests_df) < 0.08
    )
    plan = get_executed_plan(
        in_buckets(facts_df, materialize(digests_df.select("bucket")))
    )
    assert "Exchange hashpartitioning" not in plan


def test_payroll_scan_pushes_down_filters_and_prunes_columns(cluster, sample_dir):
    plan = get_executed_plan(service.payroll_tenure(cluster, sample_dir))
    assert "EqualTo(employer_id,7600001)" in plan
    assert "GreaterThan(gross,5.00)" in plan
    assert "received_at" not in plan


@pytest.mark.parametrize(
    "query", [service.service_signals, disability.disability_records]
)
def test_dataset_filter_is_pushed_down_to_every_scan(cluster, sample_dir, query):
    plan = get_executed_plan(query(cluster, sample_dir))
    pushed_filters = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert pushed_filters
    assert all(
        re.search(r"(In|EqualTo)\(dataset,", filters) for filters in pushed_filters
    )


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (service.census_signals, 1, 0),
        (service.life_event_parties, 1, 0),
        (service.visa_signals, 1, 2),
        (service.pension_summary, 1, 1),
        (service.payroll_tenure, 1, 2),
        (service.payroll_service_spells, 1, 2),
        (service.cohort_source_labels, 8, 4),
        (qualifications.qualification_awards, 2, 0),
        (qualifications.qualification_quarter_spells, 2, 2),
        (disability.disability_spells_condensed, 5, 5),
    ],
)
def test_number_of_scans_and_shuffles(spark, sample_dir, query, scans, shuffles):
    plan = get_executed_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (
        scans,
        shuffles,
    )
