"""Tests that incrementally updating tables built from an older release matches a full rebuild."""

from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cohortkit import ProjectArea, Release
from cohortkit.plans.disability import jobs as disability
from cohortkit.plans.refresh.queries import (
    apply_release_corrections,
    release_refresh_run,
)
from cohortkit.plans.refresh.sql import STORED_TABLES
from cohortkit.plans.service import cohort
from cohortkit.plans.service import jobs as service
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources import corrections
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.releases import (
    LOAD_TIMES,
    generate_edge_case_tables,
    day,
    write_table,
)

OUTPUT_TABLES = (*service.TABLES, *disability.TABLES)


def make_payroll_row(uid, load_year):
    received_at = datetime(load_year, 1, 1, tzinfo=UTC)
    base_fields = dict(
        employer_id=7600001, period_date=day("2015-01-31"), gross=Decimal(100)
    )
    return dict(base_fields, uid=uid, received_at=received_at)


def test_incremental_update_matches_full_rebuild_for_all_tables(
    spark, release_of, awkward_dir, area, monkeypatch
):
    old_tables = {
        name: (
            [
                row
                for row in rows
                if row.get("received_at", LOAD_TIMES[0]) < LOAD_TIMES[2]
            ]
            if "received_at" in Release(spark, awkward_dir)[name].columns
            else rows
        )
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    old_release = Release(spark, release_of(**old_tables))
    new_release = Release(spark, awkward_dir)
    service.build_cohort(old_release, area)
    disability.build_spells(old_release, area)

    monkeypatch.delattr(service, "build_cohort")
    monkeypatch.delattr(disability, "build_spells")
    service.update_cohort(new_release, area)
    disability.merge_spells(new_release, area)
    for table in OUTPUT_TABLES:
        assert_matches_sql(area.read(table), awkward_dir, STORED_TABLES[table])


def test_update_rejects_changed_rules_and_detects_backdated_rows(
    spark, release_of, area
):
    service.build_cohort(
        Release(spark, release_of(payroll=[make_payroll_row(1, 2016)])), area
    )
    new_release = Release(
        spark,
        release_of(payroll=[make_payroll_row(1, 2016), make_payroll_row(2, 2015)]),
    )
    with pytest.raises(ValueError, match="other rules"):
        service.update_cohort(new_release, area, ServiceRules(employer_ids=(5,)))
    changes_df = service.update_cohort(new_release, area).select("uid", "merge_action")
    assert to_multiset(changes_df) == to_multiset([(1, "unchanged"), (2, "inserted")])


def make_pension_row(uid, serv_code="181"):
    return dict(uid=uid, tier=1, serv_code=serv_code, start_date=day("2010-01-01"))


def make_assessment_row(uid, assessment_date, hearing):
    base_fields = dict(dataset="aged_care", assessment_type="HC")
    return dict(
        base_fields, uid=uid, assessment_date=day(assessment_date), hearing=hearing
    )


def test_applies_in_place_corrections_with_unchanged_load_times_and_row_counts(
    spark, release_of, area
):
    release_dir = release_of(
        payroll=[make_payroll_row(1, 2016), make_payroll_row(2, 2016)],
        benefit_payments=[make_pension_row(2), make_pension_row(4)],
        health_assessments=[
            make_assessment_row(1, "2015-01-01", 0),
            make_assessment_row(1, "2016-01-01", 3),
        ],
    )
    service.build_cohort(Release(spark, release_dir), area)
    disability.build_spells(Release(spark, release_dir), area)
    corrected_tables = {
        "payroll": [make_payroll_row(3, 2016), make_payroll_row(2, 2016)],
        "benefit_payments": [make_pension_row(2, "999"), make_pension_row(4)],
        "health_assessments": [
            make_assessment_row(1, "2015-01-01", 0),
            make_assessment_row(5, "2016-01-01", 3),
        ],
    }
    for table, rows in corrected_tables.items():
        write_table(Path(release_dir, f"{table}.parquet"), table, rows)

    cohort_changes = [(1, 1, 0, "deleted"), (2, 1, 1, "updated"), (3, 0, 1, "inserted")]
    cohort_changes.append((4, 1, 1, "unchanged"))
    expected = {
        "cohort_population": cohort_changes,
        "cohort_2019": cohort_changes,
        "pension_ranges": [(2, 1, 0, "deleted"), (4, 1, 1, "unchanged")],
        "functional_disability": [(1, 2, 1, "updated"), (5, 0, 1, "inserted")],
        "functional_disability_spells": [(1, 4, 2, "updated"), (5, 0, 2, "inserted")],
    }
    changes_df = apply_release_corrections(spark, release_dir, area.root)
    assert to_multiset(changes_df) == to_multiset(
        (table, *row) for table, rows in expected.items() for row in rows
    )
    assert to_multiset(area.view("disability_any").select("uid")) == to_multiset(
        [(1,), (5,)]
    )

    def list_output_files():
        return {
            file
            for table in OUTPUT_TABLES
            for file in Path(area.root, table).rglob("*")
        }

    files_before = list_output_files()
    rerun_df = apply_release_corrections(spark, release_dir, area.root)
    assert {row.merge_action for row in rerun_df.collect()} == {"unchanged"}
    release_refresh_run(spark, release_dir, area.root)
    assert list_output_files() == files_before
    for table in OUTPUT_TABLES:
        assert_matches_sql(area.read(table), release_dir, STORED_TABLES[table])


def test_corrections_handle_unrelated_release_with_different_lookup_and_crosswalk(
    shuffling_spark, release_of, awkward_dir, tmp_path
):
    area = ProjectArea(shuffling_spark, str(tmp_path))
    unrelated_release = Release(
        shuffling_spark, release_of(**generate_edge_case_tables(seed=2))
    )
    service.build_cohort(unrelated_release, area)
    disability.build_spells(unrelated_release, area)
    apply_release_corrections(shuffling_spark, awkward_dir, area.root)
    for table in OUTPUT_TABLES:
        assert_matches_sql(area.read(table), awkward_dir, STORED_TABLES[table])


def test_recomputes_only_changed_buckets_and_writes_only_changed_rows(
    spark, release_of, area, monkeypatch
):
    payroll_rows = [make_payroll_row(uid, 2016) for uid in range(200)]
    service.build_cohort(Release(spark, release_of(payroll=payroll_rows)), area)
    captured_inputs = []
    original_indicators = cohort.indicators
    monkeypatch.setattr(
        cohort,
        "indicators",
        lambda *args: captured_inputs.append(args[0]) or original_indicators(*args),
    )
    new_release = Release(
        spark,
        release_of(
            payroll=[
                *payroll_rows[1:],
                make_payroll_row(7, 2016),
                make_payroll_row(500, 2017),
            ]
        ),
    )
    changes_df = service.correct_tables(new_release, area)[service.COHORT_TABLE].changes
    assert to_multiset(captured_inputs[0].select("uid")) == to_multiset(
        [(7,), (7,), (500,)]
    )
    assert to_multiset(
        (row.uid, row[-1]) for row in changes_df.collect()
    ) == to_multiset([(0, "deleted"), (500, "inserted")])


def test_interrupted_correction_is_not_marked_current_and_next_run_recovers(
    spark, release_of, area, monkeypatch
):
    first_release, second_release = (
        Release(spark, release_of(payroll=[make_payroll_row(uid, 2016)]))
        for uid in (1, 2)
    )
    service.build_cohort(first_release, area)
    original_upsert = ProjectArea.upsert

    def crash_on_second_table(self, name, *args):
        if name == service.COHORT_2019_TABLE:
            raise RuntimeError("made-up crash")
        return original_upsert(self, name, *args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(ProjectArea, "upsert", crash_on_second_table)
        service.correct_tables(second_release, area)
    assert not area.has(
        service.COHORT_2019_TABLE, second_release.stamp(cohort.INPUTS, DEFAULT_RULES)
    )

    # The stored digests still match the first release, but the cohort table has already changed.
    service.correct_tables(first_release, area)
    assert [area.read(table).first().uid for table in service.TABLES[:2]] == [1, 1]


def test_equivalent_release_marks_table_current_without_writing_rows(
    spark, release_of, area
):
    first_release, equivalent_release = (
        Release(spark, release_of(payroll=[make_payroll_row(1, year)]))
        for year in (2016, 2020)
    )
    files_before = service.build_cohort(first_release, area).inputFiles()
    service.correct_tables(equivalent_release, area)
    assert area.has(
        service.COHORT_TABLE, equivalent_release.stamp(cohort.INPUTS, DEFAULT_RULES)
    )
    assert area.read(service.COHORT_TABLE).inputFiles() == files_before
    assert area.superseded(service.COHORT_TABLE) == []


def test_digests_ignore_row_order_but_depend_on_null_position(spark):
    def compute_digests(*rows):
        facts_df = spark.createDataFrame(rows, "uid long, a int, b int")
        return to_multiset(corrections.compute_bucket_digests(facts_df))

    assert compute_digests((1, 5, None), (1, 6, 6)) == compute_digests(
        (1, 6, 6), (1, 5, None)
    )
    assert compute_digests((1, 5, None)) != compute_digests((1, None, 5))
