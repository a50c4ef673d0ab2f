"""Corrected qualification tables equal a full update. All awards are made up for the tests."""

from pyspark.sql import functions as F

from cohortkit import ProjectArea, Release
from cohortkit.plans.qualifications import highest, jobs, queries, sql
from cohortkit.plans.refresh.sql import STORED_TABLES
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.plans import get_executed_plan
from tests.support.releases import generate_edge_case_tables, day


def make_award_row(uid, level, provider="12"):
    defaults = dict(dataset="tertiary", award_year=2010)
    return dict(defaults, uid=uid, level_code=level, provider_code=provider)


def quarter(uid, region="01"):
    return dict(uid=uid, quarter_start=day("2020-01-01"), region_code=region)


def test_corrections_recompute_only_affected_people_and_preserve_other_columns(
    spark, release_of, area, monkeypatch
):
    old_release = release_of(
        education_records=[
            make_award_row(1, 7),
            make_award_row(2, 7),
            make_award_row(2, 4),
            make_award_row(3, 5),
            make_award_row(6, 2),
        ],
        person_quarters=list(map(quarter, [1, 2, 3, 4, 6])),
    )
    new_release = release_of(
        education_records=[
            make_award_row(1, 7),
            make_award_row(2, 4),
            make_award_row(3, 5, provider="34"),
            make_award_row(5, 1),
        ],
        person_quarters=[*map(quarter, [1, 2, 3, 5]), quarter(4, region="02")],
    )
    master_df = jobs.update_master(Release(spark, old_release), area)
    area.write(jobs.MASTER_TABLE, master_df.withColumn("in_work", F.lit(1)))
    recomputed_dfs = []
    original_with_bands = highest.with_bands
    monkeypatch.setattr(
        highest,
        "with_bands",
        lambda *args: recomputed_dfs.append(args[0]) or original_with_bands(*args),
    )

    changes_df = queries.apply_qualification_corrections(spark, new_release, area.root)
    assert to_multiset(changes_df.filter("merge_action != 'unchanged'")) == to_multiset(
        [
            ("highest_qual", 2, 1, 1, "updated"),
            ("highest_qual", 5, 0, 1, "inserted"),
            ("highest_qual", 6, 1, 0, "deleted"),
            ("qual_level_ent", 3, 1, 1, "updated"),
            ("qual_level_ent", 5, 0, 1, "inserted"),
            ("qual_level_ent", 6, 1, 0, "deleted"),
            ("master_table", 2, 1, 1, "updated"),
            ("master_table", 4, 1, 1, "updated"),
            ("master_table", 5, 0, 1, "inserted"),
            ("master_table", 6, 1, 0, "deleted"),
        ]
    )
    assert {row.uid for row in recomputed_dfs[0].collect()} == {2, 3, 4, 5}
    columns = ["uid", "region_code", "qual_level__7_10", "in_work"]
    expected = [(1, "01", 1, 1), (2, "01", 0, 1), (3, "01", 0, 1), (4, "02", None, 1)]
    expected.append((5, "01", 0, None))
    assert to_multiset(area.read(jobs.MASTER_TABLE).select(columns)) == to_multiset(
        expected
    )
    input_stamp = Release(spark, new_release).stamp(jobs.INPUTS)
    assert all(area.has(table, input_stamp) for table in jobs.TABLES)

    rerun_df = queries.apply_qualification_corrections(spark, new_release, area.root)
    assert {row.merge_action for row in rerun_df.collect()} == {"unchanged"}
    assert to_multiset(
        jobs.update_master(Release(spark, new_release), area).select(columns)
    ) == to_multiset(expected)


def test_corrections_from_unrelated_release_match_sql_and_preserve_bucketing(
    shuffling_spark, release_of, awkward_dir, tmp_path
):
    area = ProjectArea(shuffling_spark, str(tmp_path))
    jobs.update_master(
        Release(shuffling_spark, release_of(**generate_edge_case_tables(seed=2))), area
    )
    jobs.apply_table_corrections(Release(shuffling_spark, awkward_dir), area)
    for table in jobs.TABLES:
        assert_matches_sql(area.read(table), awkward_dir, STORED_TABLES[table])
    view_df = area.view(jobs.QUARTER_SPELLS_VIEW)
    assert_matches_sql(view_df, awkward_dir, sql.QUALIFICATION_QUARTER_SPELLS)
    person_counts_df = area.read(jobs.MASTER_TABLE).groupBy("uid").count()
    assert "Exchange" not in get_executed_plan(person_counts_df)


def test_corrections_repair_spells_written_separately_from_another_release(
    spark, release_of, area
):
    first_release, second_release = (
        Release(spark, release_of(education_records=[make_award_row(1, level)]))
        for level in (3, 8)
    )
    jobs.update_master(first_release, area)
    jobs.write_spells_table(second_release, area)
    jobs.apply_table_corrections(first_release, area)
    assert [
        row.qualification_level for row in area.read(jobs.SPELLS_TABLE).collect()
    ] == [3]
