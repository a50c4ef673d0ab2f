"""Test deletes, partitioning, bucketing and profiling of stored tables."""

import re
from datetime import date
from pathlib import Path

import pytest

from cohortkit import ProjectArea, Release
from cohortkit.operators.changes import compute_changes
from cohortkit.plans.outcomes import annual, assembly, queries
from cohortkit.plans.qualifications import highest
from cohortkit.plans.qualifications import jobs as qualifications
from cohortkit.plans.service.rules import DEFAULT_RULES
from cohortkit.sources.project_area import TableLayout
from tests.support.compare import to_multiset
from tests.support.plans import get_executed_plan
from tests.support.rows import make_payroll_row, make_resident_row

PARTITIONED_LAYOUT = TableLayout(partition_by="k")


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "k int, v string")


def get_written_folders(area, write_fn):
    existing_files = set(Path(area.root).rglob("*.parquet"))
    write_fn()
    return {
        file.parent.name
        for file in set(Path(area.root).rglob("*.parquet")) - existing_files
    }


def test_deleted_keys_are_absent_from_table_and_views_until_reinserted(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS project")
    area = ProjectArea(spark, str(tmp_path), database="project")
    area.write("t", rows(spark, (1, "a"), (2, "b"), (None, "c")))
    area.publish("t", {"surviving": "SELECT * FROM {table}"})
    for expected in ([(1, None), (3, "d")], [], [(None, "c"), (2, "b")]):
        area.upsert(
            "t", compute_changes(area.read("t"), rows(spark, *expected), ["k"]), ["k"]
        )
        assert (
            to_multiset(area.read("t"))
            == to_multiset(spark.table("project.surviving"))
            == to_multiset(expected)
        )
    area.upsert("t", rows(spark, (1, "z")), ["k"])
    assert to_multiset(spark.table("project.surviving")) == to_multiset(
        [*expected, (1, "z")]
    )
    area.compact("t")
    assert to_multiset(area.read("t")) == to_multiset([*expected, (1, "z")])


def test_replace_partitions_overwrites_clears_and_adds_only_requested_partitions(
    spark, area
):
    original_df = area.write(
        "t",
        rows(spark, (1, "a"), (2, "b"), (3, "c"), (None, "d")),
        layout=PARTITIONED_LAYOUT,
    )
    new_df = rows(spark, (2, "x"), (4, "y"), (1, "not asked for"))
    written_partitions = get_written_folders(
        area, lambda: area.replace_partitions("t", new_df, "k", [2, 3, 4])
    )
    assert written_partitions == {"k=2", "k=4"}
    assert to_multiset(area.read("t")) == to_multiset(
        [(1, "a"), (2, "x"), (4, "y"), (None, "d")]
    )
    assert original_df.filter("k = 3").count() == 1
    assert sorted(Path(folder).name for folder in area.superseded("t")) == [
        "k=2",
        "k=3",
    ]
    assert "PartitionFilters: [isnotnull(k" in get_executed_plan(
        area.read("t").filter("k = 2")
    )


def test_replace_partitions_is_atomic_on_failure(spark, area):
    area.write("t", rows(spark, (1, "a"), (2, "b")), layout=PARTITIONED_LAYOUT)
    failing_df = spark.range(1, 3, 1, 2).selectExpr(
        "int(id) AS k", "if(id = 2, raise_error('made-up crash'), 'new') AS v"
    )
    with pytest.raises(Exception, match="made-up crash"):
        area.replace_partitions("t", failing_df, "k", [1, 2])
    assert to_multiset(area.read("t")) == to_multiset([(1, "a"), (2, "b")])


def test_replace_partitions_converts_unpartitioned_table_and_can_empty_it(spark, area):
    area.write("t", rows(spark, (1, "a"), (2, "b")))
    area.replace_partitions("t", rows(spark, (2, "x")), "k", [2])
    assert to_multiset(area.read("t")) == to_multiset([(1, "a"), (2, "x")])
    area.replace_partitions("t", rows(spark), "k", [1, 2])
    assert area.read("t").collect() == [] and area.read("t").columns == ["k", "v"]
    with pytest.raises(ValueError, match="partitioned"):
        area.upsert("t", rows(spark), ["k"])


def test_single_year_rerun_writes_only_that_partition(spark, release_of, area):
    release = release_of(person_details=[make_resident_row(1, 1970)])
    queries.annual_outcomes_build(spark, release, area.root)
    written_partitions = get_written_folders(
        area, lambda: queries.annual_outcomes_build(spark, release, area.root, [2021])
    )
    assert (
        written_partitions == {"ref_year=2021"}
        and area.read(annual.OUTCOMES_TABLE).count() == 2
    )


def test_late_arriving_payroll_updates_only_refreshed_quarters(spark, release_of, area):
    q3_2021 = date(2021, 7, 1)
    q4_2021 = date(2021, 10, 1)
    q1_2022 = date(2022, 1, 1)

    def make_quarter_rows(*starts):
        return [
            dict(uid=uid, quarter_start=start) for uid in (1, 2) for start in starts
        ]

    assembly.write_analysis_table(
        Release(spark, release_of(person_quarters=make_quarter_rows(q3_2021, q4_2021))),
        area,
    )
    late_payroll = [
        make_payroll_row(1, "2021-08-31", 10),
        make_payroll_row(1, "2021-11-30", 0),
        make_payroll_row(2, "2022-01-31", 30),
    ]
    new_release = release_of(
        person_quarters=make_quarter_rows(q3_2021, q4_2021, q1_2022),
        payroll=late_payroll,
    )
    results = []

    def refresh():
        refreshed_df = queries.refresh_master_quarters(
            spark, new_release, area.root, [q4_2021, q1_2022]
        )
        results.append(
            refreshed_df.select("uid", "quarter_start", "earnings", "refresh_action")
        )

    assert get_written_folders(area, refresh) == {
        f"quarter_start={q4_2021}",
        f"quarter_start={q1_2022}",
    }
    assert to_multiset(results[0]) == to_multiset(
        [
            (1, q3_2021, None, "kept"),
            (2, q3_2021, None, "kept"),
            (1, q4_2021, 0, "updated"),
            (2, q4_2021, None, "unchanged"),
            (1, q1_2022, None, "inserted"),
            (2, q1_2022, 30, "inserted"),
        ]
    )
    full_build_stamp = Release(spark, new_release).stamp(assembly.INPUTS, DEFAULT_RULES)
    assert not area.has(assembly.ANALYSIS_TABLE, full_build_stamp)
    refresh()
    assert to_multiset(results[1].drop("refresh_action")) == to_multiset(
        results[0].drop("refresh_action")
    )


def test_master_update_shuffles_only_spells(shuffling_spark, awkward_dir, tmp_path):
    area = ProjectArea(shuffling_spark, str(tmp_path / "it's an area"))
    master_df = qualifications.update_master(
        Release(shuffling_spark, awkward_dir), area
    )
    assert len(master_df.inputFiles()) == 4
    banded_df = highest.with_bands(master_df, area.read(qualifications.SPELLS_TABLE))
    plan = get_executed_plan(banded_df.repartition(4, "uid"))
    assert "Bucketed: true" in plan
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["_key"]


def test_upserts_preserve_bucketing(shuffling_spark, tmp_path):
    spark = shuffling_spark
    area = ProjectArea(shuffling_spark, str(tmp_path))
    area.write(
        "t",
        rows(spark, (1, "a"), (2, "b")),
        layout=TableLayout(bucket_by="k", n_buckets=3),
    )
    area.upsert("t", rows(spark, (2, "x")), ["k"])
    assert to_multiset(area.read("t")) == to_multiset([(1, "a"), (2, "x")])
    for expected in ([(k, "y") for k in (None, *range(2, 20))], [(5, "y")], [(5, "y")]):
        area.upsert(
            "t", compute_changes(area.read("t"), rows(spark, *expected), ["k"]), ["k"]
        )
        assert to_multiset(area.read("t")) == to_multiset(expected)
        assert to_multiset(area.read("t").filter("k = 5")) == to_multiset([(5, "y")])
        assert "Exchange" not in get_executed_plan(area.read("t").groupBy("k").count())
    area.compact("t")
    assert "Exchange" not in get_executed_plan(area.read("t").groupBy("k").count())


def test_profile_reflects_upserts(spark, area):
    area.write("t", rows(spark, (1, "a"), (2, "b")))
    area.upsert(
        "t",
        compute_changes(area.read("t"), rows(spark, (2, None), (7, "c")), ["k"]),
        ["k"],
    )
    expected = {"n_rows": 2, "n_null": {"k": 0, "v": 1}, "control_total": {"k": "9"}}
    assert area.profile("t") == expected
    area.upsert("t", compute_changes(area.read("t"), rows(spark), ["k"]), ["k"])
    assert area.profile("t")["n_rows"] == 0
    area.write("t", rows(spark))
    area.upsert("t", rows(spark), ["k"])
    assert area.profile("t")["n_rows"] == 0


@pytest.mark.parametrize(
    "layout", [TableLayout(), PARTITIONED_LAYOUT, TableLayout(bucket_by="k")]
)
def test_write_computes_and_stores_profile_in_single_pass(spark, area, layout):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    df = rows(spark, (2**31 - 1, "a"), (2**31 - 1, None), (None, None))
    area.write(
        "t", df.mapInArrow(count_rows, df.schema), layout=layout, control_totals=True
    )
    assert n_computed.value == 3
    assert ProjectArea(spark, area.root).profile("t") == {
        "n_rows": 3,
        "n_null": {"k": 1, "v": 2},
        "control_total": {"k": str(2**32 - 2)},
    }
    area.write("t", df.limit(0), control_totals=True)
    assert area.profile("t")["n_rows"] == 0 and area.profile("t")["control_total"] == {
        "k": None
    }
