"""Tests for highest qualifications and the master table update."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortkit import Release
from cohortkit.functions.dates import OPEN_END_DATE
from cohortkit.plans.qualifications import highest, jobs, queries, sql
from cohortkit.plans.service.rules import ServiceRules
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.releases import day, write_table


@pytest.fixture
def awards(spark):
    """Return an overseas award, two levels in one quarter, then a lower, an equal and an undated award."""
    rows = [
        (1, None, day("2013-03-05"), -1),
        (1, 10, day("2020-01-10"), 2),
        (1, 20, day("2020-03-31"), 4),
        (1, 30, day("2020-05-01"), 3),
        (1, 40, day("2020-08-01"), 4),
        (1, 50, None, 9),
    ]
    schema = "uid bigint, provider_code int, event_date date, qualification_level int"
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def quarters(spark):
    start_dates = ["2012-10-01", "2019-10-01", "2020-04-01", "2020-07-01"]
    return spark.createDataFrame(
        [(1, day(q)) for q in start_dates], "uid bigint, quarter_start date"
    )


def test_spell_starts_only_on_dated_award_with_higher_level(awards):
    assert to_multiset(highest.spells(awards)) == to_multiset(
        [
            (1, -1, day("2013-03-05"), day("2020-01-09")),
            (1, 2, day("2020-01-10"), day("2020-03-30")),
            (1, 4, day("2020-03-31"), OPEN_END_DATE),
        ]
    )


def test_quarter_alignment_drops_level_superseded_in_same_quarter(awards):
    assert to_multiset(
        highest.align_spells_to_quarters(highest.spells(awards))
    ) == to_multiset(
        [
            (1, -1, day("2013-01-01"), day("2019-12-31")),
            (1, 4, day("2020-01-01"), OPEN_END_DATE),
        ]
    )


def test_bands_are_zero_for_overseas_award_and_null_without_award(awards, quarters):
    rows = (
        highest.with_bands(quarters, highest.spells(awards))
        .orderBy("quarter_start")
        .collect()
    )
    assert [row[2:] for row in rows] == [
        (None, None, None),
        (0, 0, 0),
        (0, 1, 0),
        (0, 1, 0),
    ]


def test_second_provider_at_same_level_is_included_from_award_date(awards, quarters):
    provider_spells_df = highest.build_provider_spells(awards, highest.spells(awards))
    assert to_multiset(
        highest.get_providers_by_quarter(quarters, provider_spells_df)
    ) == to_multiset(
        [
            (1, None, day("2019-10-01")),
            (1, 20, day("2020-04-01")),
            (1, 20, day("2020-07-01")),
            (1, 40, day("2020-07-01")),
        ]
    )


def test_update_replaces_bands_and_preserves_columns_from_other_jobs(
    spark, awkward_dir, area
):
    release = Release(spark, awkward_dir)
    column_overrides = {"qual_level__4_6": F.lit("stale"), "in_work": F.lit(1)}
    area.write(
        jobs.MASTER_TABLE,
        jobs.update_master(release, area).withColumns(column_overrides),
    )

    master_df = jobs.update_master(release, area)
    assert {row.in_work for row in master_df.collect()} == {1}
    assert_matches_sql(master_df.drop("in_work"), awkward_dir, sql.MASTER_WITH_BANDS)
    view_df = spark.table(jobs.QUARTER_SPELLS_VIEW)
    assert_matches_sql(view_df, awkward_dir, sql.QUALIFICATION_QUARTER_SPELLS)


def test_new_release_rebuilds_master_table(spark, awkward_dir, empty_dir, area):
    jobs.update_master(Release(spark, awkward_dir), area)
    assert jobs.update_master(Release(spark, empty_dir), area).isEmpty()


def test_awards_and_reports_cover_all_sources(spark, release_of):
    leaver_row = dict(dataset="leaver", award_year=2008, attain_code=24, year_level=12)
    records = [
        dict(leaver_row, eligibility="Domestic ", provider_code=" 12"),
        dict(leaver_row, eligibility="FOREIGN"),
        dict(dataset="tertiary", award_year=2016, level_code=7, provider_code="x"),
        dict(dataset="school", award_year=2007, level_code=99),
        dict(dataset="industry", end_date=day("2012-06-30"), awarded_1=0, awarded_4=2),
    ]
    payroll_row = dict(uid=1, employer_id=5, gross=Decimal(100))
    release_dir = release_of(
        education_records=[dict(record, uid=1) for record in records],
        survey_responses=[dict(dataset="census_2013", uid=1, highest_qual_code="03")],
        person_details=[dict(uid=1, birth_year=1991)],
        payroll=[
            dict(payroll_row, period_date=day(date))
            for date in ("2010-01-31", "2014-01-31")
        ],
    )
    assert to_multiset(
        queries.qualification_awards(spark, release_dir).drop("uid")
    ) == to_multiset(
        [
            (12, day("2008-12-01"), 2, "leavers"),
            (None, day("2012-06-30"), 4, "industry"),
            (None, day("2013-03-05"), 3, "cen2013"),
            (None, day("2016-12-01"), 7, "tertiary"),
        ]
    )
    assert to_multiset(queries.awards_by_year(spark, release_dir)) == to_multiset(
        [
            (2008, "leavers", 2, 1, 1, 1),
            (2012, "industry", 4, 1, 1, 0),
            (2016, "tertiary", 7, 1, 1, 0),
        ]
    )
    proxy_dates_df = queries.census_award_proxy_dates(spark, release_dir)
    assert to_multiset(proxy_dates_df) == to_multiset(
        [(1, "cen2013", 3, day("2009-12-01"), 1)]
    )
    service_levels_df = queries.qualification_over_service(
        spark, release_dir, ServiceRules(employer_ids=(5,))
    )
    assert to_multiset(service_levels_df) == to_multiset(
        [(1, day("2010-01-31"), day("2014-01-31"), 2, 4, 7)]
    )


def test_master_table_is_rebuilt_only_when_person_quarters_change(
    spark, release_of, area
):
    quarter_row = dict(uid=1, quarter_start=day("2020-01-01"))
    release_dir = release_of(person_quarters=[quarter_row])
    master_df = jobs.update_master(Release(spark, release_dir), area)
    area.write(jobs.MASTER_TABLE, master_df.withColumn("in_work", F.lit(1)))

    def overwrite_and_update_master(table, rows):
        write_table(Path(release_dir, f"{table}.parquet"), table, rows)
        return jobs.update_master(Release(spark, release_dir), area).first()

    degree_row = dict(uid=1, dataset="tertiary", award_year=2010, level_code=7)
    updated_row = overwrite_and_update_master("education_records", [degree_row])
    assert (updated_row.in_work, updated_row.qual_level__7_10) == (1, 1)
    assert "in_work" not in overwrite_and_update_master(
        "person_quarters", [dict(quarter_row, uid=2)]
    )
