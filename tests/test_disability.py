"""Test functional disability spells and the tables that store them."""

from datetime import UTC, datetime, timedelta
from itertools import groupby
from operator import itemgetter

import pytest

from cohortkit import Release
from cohortkit.functions.dates import OPEN_END_DATE
from cohortkit.plans.disability import histories, jobs, levels, queries, sql
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.releases import day

LATER_LOAD_TIME = datetime(2021, 1, 1, tzinfo=UTC)


@pytest.fixture
def records(spark):
    """Return one person's hearing records.

    One is undated, two share a date, and the last two have the same source and level.
    """
    observations = [
        ("GSS", None, 0),
        ("IRAI", day("2018-03-05"), 2),
        ("CEN2018", day("2018-03-05"), 1),
        ("IRAI", day("2020-03-31"), 2),
        ("IRAI", day("2021-01-01"), 2),
    ]
    rows = [(1, *observation, *[None] * 5) for observation in observations]
    return levels.worst_per_day(spark.createDataFrame(rows, levels.OBSERVATION_SCHEMA))


def collect_hearing_spells(spells_df):
    return to_multiset(
        spells_df.filter("func_disability_type = 'hearing'").drop(
            "uid", histories.TYPE_COLUMN
        )
    )


def test_spells_break_date_ties_by_source_and_do_not_merge_equal_levels(records):
    assert collect_hearing_spells(histories.spells(records)) == to_multiset(
        [
            ("GSS", 0, None, day("2018-03-04")),
            ("IRAI", 2, day("2018-03-05"), day("2018-03-04")),
            ("CEN2018", 1, day("2018-03-05"), day("2020-03-30")),
            ("IRAI", 2, day("2020-03-31"), day("2020-12-31")),
            ("IRAI", 2, day("2021-01-01"), OPEN_END_DATE),
        ]
    )


def test_non_empty_spells_have_no_overlaps_or_gaps(spark, sample_dir):
    spells_df = histories.drop_empty_spells(
        histories.spells(levels.build_disability_records(Release(spark, sample_dir)))
    )
    sorted_spells = spells_df.orderBy(*histories.HISTORY_KEY, "startdate").collect()
    for _, history in groupby(sorted_spells, key=itemgetter(*histories.HISTORY_KEY)):
        start_dates, end_dates = zip(
            *((spell.startdate, spell.finishdate) for spell in history)
        )
        assert end_dates == (
            *(start - timedelta(days=1) for start in start_dates[1:]),
            OPEN_END_DATE,
        )


def test_condensing_merges_only_adjacent_spells_with_same_level_and_source(records):
    condensed = collect_hearing_spells(histories.build_condensed_spells(records))
    assert len(condensed) == 4
    assert ("IRAI", 2, day("2020-03-31"), OPEN_END_DATE, 2) in condensed


def test_quarter_uses_level_as_of_quarter_end(spark, records):
    expected = {day("2017-10-01"): None, day("2018-01-01"): 1, day("2020-01-01"): 2}
    quarters_df = spark.createDataFrame(
        [(1, q) for q in expected], "uid bigint, quarter_start date"
    )
    rows = histories.with_quarter_end_levels(quarters_df, records).collect()
    assert {row.quarter_start: row.dv_hearing for row in rows} == expected


def test_rerun_replaces_tables_and_views(spark, awkward_dir, empty_dir, area):
    spells_df = jobs.build_spells(Release(spark, awkward_dir), area)
    for spell_type in histories.SPELL_TYPES:
        expected_df = spells_df.filter(spells_df[histories.TYPE_COLUMN] == spell_type)
        assert to_multiset(spark.table(f"disability_{spell_type}")) == to_multiset(
            expected_df
        )

    jobs.build_spells(Release(spark, empty_dir), area)
    assert all(area.read(table).isEmpty() for table in jobs.TABLES)
    assert spark.table("disability_any").isEmpty()


def test_merge_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, area):
    first_run_df = queries.disability_spells_merge(spark, awkward_dir, area.root)
    assert {row.merge_action for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    rerun_df = queries.disability_spells_merge(spark, awkward_dir, area.root)
    assert {row.merge_action for row in rerun_df.collect()} == {"unchanged"}
    assert_matches_sql(area.read(jobs.SPELLS_TABLE), awkward_dir, sql.DISABILITY_SPELLS)


@pytest.mark.parametrize("late", ["needs_assessment", "support_need"])
def test_merge_joins_late_arriving_assessment_row_to_earlier_load(
    spark, release_of, late
):
    assessment_keys = dict(moh_uid=5, assessment_id=6, client_uid=7)
    row_by_dataset = {
        "needs_assessment": dict(assessment_keys, completed_text="05MAR12"),
        "support_need": dict(assessment_keys, need_code=1003),
    }
    row_by_dataset[late]["received_at"] = LATER_LOAD_TIME
    release = release_of(
        health_assessments=[
            dict(row, dataset=dataset) for dataset, row in row_by_dataset.items()
        ],
        id_crosswalk=[dict(uid=1, dataset="concordance", moh_uid=5)],
    )
    assert collect_hearing_spells(
        queries.disability_spells_merge(spark, release)
    ) == to_multiset([("SOCRATES", 2, day("2012-03-05"), OPEN_END_DATE, "inserted")])


def test_transition_counts_and_latest_record(records):
    assert collect_hearing_spells(histories.count_transitions(records)) == to_multiset(
        [
            ("IRAI", 2, "CEN2018", 1, 1, 1, 0.0),
            ("CEN2018", 1, "IRAI", 2, 1, 1, 757.0),
            ("IRAI", 2, "IRAI", 2, 1, 1, 276.0),
        ]
    )
    assert histories.get_latest_records(records).first().event_date == day("2021-01-01")


def test_five_sources_are_normalised_to_common_scale(spark, release_of):
    assessment_keys = dict(moh_uid=5, assessment_id=6, client_uid=7)
    release = release_of(
        survey_responses=[
            dict(
                dataset="census_2018",
                uid=1,
                age_code="040",
                dif_hearing="2",
                dif_walking="7",
            ),
            dict(dataset="census_2018", uid=2, age_code="004", dif_hearing="4"),
            dict(dataset="social", uid=1, dif_hearing="11", dif_walking="14"),
            dict(dataset="social", uid=1, dif_hearing="12", dif_walking="11"),
            dict(dataset="labour_disability", hlfs_uid=8, dif_hearing="11"),
        ],
        health_assessments=[
            dict(
                dataset="aged_care",
                uid=1,
                assessment_type="HC",
                walking=0,
                stairs_perform=4,
            ),
            dict(dataset="aged_care", uid=2, assessment_type="CA", hearing=4),
            dict(assessment_keys, dataset="needs_assessment", completed_text="05MAR12"),
            dict(assessment_keys, dataset="support_need", need_code=1003),
        ],
        id_crosswalk=[dict(uid=1, dataset="concordance", moh_uid=5, hlfs_uid=8)],
    )
    columns = [
        "uid",
        "record_source",
        "dv_hearing",
        "dv_walking",
        "overall_dv_indication",
    ]
    assert to_multiset(
        queries.disability_records(spark, release).select(columns)
    ) == to_multiset(
        [
            (1, "CEN2018", 1, None, 0),
            (1, "GSS", 1, 2, 1),
            (1, "HLFS", 0, None, 0),
            (1, "IRAI", None, 2, 1),
            (1, "SOCRATES", 2, None, 1),
        ]
    )
    needs_df = queries.support_need_levels(spark, release).select(
        "uid", "event_date", "dv_hearing"
    )
    assert to_multiset(needs_df) == to_multiset([(1, day("2012-03-05"), 2)])
    survey_df = queries.survey_difficulty_levels(spark, release).select(columns[1:3])
    assert to_multiset(survey_df) == to_multiset(
        [("CEN2018", 1), ("GSS", 0), ("GSS", 1), ("HLFS", 0)]
    )
