"""Tests for the full release refresh."""

from pathlib import Path

import pytest

from cohortkit.plans.qualifications import highest
from cohortkit.plans.refresh import sql
from cohortkit.plans.refresh.queries import release_refresh_run
from cohortkit.plans.service.rules import ServiceRules
from cohortkit.sources.project_area import VIEWS_DIR
from cohortkit.sources.release import ReleaseError
from tests.support.compare import assert_matches_sql
from tests.support.releases import write_table


def get_written_tables(area, run):
    before = set(Path(area.root).glob("*/*"))
    run()
    return {folder.parent.name for folder in set(Path(area.root).glob("*/*")) - before}


def test_failed_refresh_resumes_and_matches_uninterrupted_run(
    spark, awkward_dir, area, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("made-up crash")

    def run_refresh():
        return release_refresh_run(spark, awkward_dir, area.root)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(highest, "with_bands", simulate_crash)
        run_refresh()

    pending_tables = {"master_table", "highest_qual", "qual_level_ent", "roll_summary"}
    assert get_written_tables(area, run_refresh) == {*pending_tables, VIEWS_DIR}
    assert get_written_tables(area, run_refresh) == set()
    assert_matches_sql(run_refresh(), awkward_dir, sql.TABLE_COUNTS)
    for table, expected_sql in sql.STORED_TABLES.items():
        assert_matches_sql(area.read(table), awkward_dir, expected_sql)


def test_empty_tables_are_reported_and_rule_change_reruns_only_affected_jobs(
    spark, empty_dir, area
):
    counts_df = release_refresh_run(spark, empty_dir, area.root)
    assert [row.n_rows for row in counts_df.collect()] == [0] * 10

    rules = ServiceRules(employer_ids=(5,))
    rebuilt_tables = get_written_tables(
        area, lambda: release_refresh_run(spark, empty_dir, area.root, rules)
    )
    assert rebuilt_tables == {
        "cohort_population",
        "cohort_2019",
        "pension_ranges",
        "roll_summary",
    }


def test_invalid_release_writes_nothing(spark, tmp_path, area):
    with pytest.raises(ReleaseError):
        release_refresh_run(spark, str(tmp_path / "no release"), area.root)
    assert not Path(area.root).exists()


def test_same_size_input_correction_reruns_only_dependent_jobs(spark, release_of, area):
    pension_row = dict(uid=1, tier=1, serv_code="181")
    release_dir = release_of(benefit_payments=[pension_row])
    release_refresh_run(spark, release_dir, area.root)
    write_table(
        Path(release_dir, "benefit_payments.parquet"),
        "benefit_payments",
        [pension_row | {"uid": 2}],
    )
    rebuilt_tables = get_written_tables(
        area, lambda: release_refresh_run(spark, release_dir, area.root)
    )
    assert rebuilt_tables == {
        "cohort_population",
        "cohort_2019",
        "pension_ranges",
        "roll_summary",
    }
    assert area.read("cohort_population").first().uid == 2
