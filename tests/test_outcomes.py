"""Tests for outcomes, comparisons and disclosure control, using hand-calculated expected values."""

import csv
from pathlib import Path

import pytest

from cohortkit.plans.outcomes import annual, confidentiality, queries
from tests.support.compare import to_multiset
from tests.support.releases import day, write_release
from tests.support.rows import (
    make_benefit_row,
    make_death_row,
    make_payroll_row,
    make_resident_row,
    served,
)


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Write a release with one former member and two non-members, all born in 1970, plus a 2019 emigrant."""
    census_row = dict(dataset="census_2018", age_code="048")
    hospital_row = dict(
        uid=1,
        dataset="hospital",
        event_date=day("2021-12-30"),
        end_date=day("2022-01-05"),
    )
    return write_release(
        tmp_path_factory.mktemp("town"),
        person_details=[
            *(make_resident_row(uid, 1970) for uid in (1, 2, 3)),
            make_resident_row(4, None, until="2019-01-01"),
        ],
        person_quarters=[
            dict(uid=uid, quarter_start=day("2021-01-01"), region_code=region)
            for uid, region in [(1, "N"), (2, "N"), (3, None), (4, "N")]
        ],
        payroll=[
            served(1),
            *[make_payroll_row(1, "2021-01-31", 100)] * 2,
            make_payroll_row(2, "2021-03-31", 700),
            make_payroll_row(2, "2021-06-30", 5),
            make_payroll_row(3, "2021-02-28", 300, employer=2),
        ],
        benefit_payments=[
            make_benefit_row(1, "2018-06-01", "2019-03-10"),
            make_benefit_row(1, "2019-03-01", "2019-03-31"),
            make_benefit_row(2, "2020-01-01", "2022-01-01"),
            make_benefit_row(3, "2021-02-01", "2021-01-01"),
            make_benefit_row(3, "2021-02-01", None),
        ],
        agency_records=[hospital_row],
        survey_responses=[
            dict(census_row, uid=1, dif_seeing="4"),
            dict(census_row, uid=2, dif_seeing="1"),
        ],
        education_records=[
            dict(
                uid=2,
                dataset="tertiary",
                award_year=2020,
                level_code=7,
                provider_code="5",
            )
        ],
    )


def test_annual_outcomes_rerun_overwrites_only_requested_years(
    spark, town, empty_dir, area
):
    expected_2019 = [
        (2019, 1, 1, 49, 0, 90, 0, 1, None),
        (2019, 2, 0, 49, 0, 0, 0, 0, None),
        (2019, 3, 0, 49, 0, 0, 0, None, None),
        (2019, 4, 0, None, 0, 0, 0, None, None),
    ]
    expected_2021 = [
        (2021, 1, 1, 51, 200, 0, 2, 1, None),
        (2021, 2, 0, 51, 700, 365, 0, 0, 7),
        (2021, 3, 0, 51, 300, 0, 0, None, None),
    ]
    assert to_multiset(
        queries.annual_outcomes_build(spark, town, area.root)
    ) == to_multiset(expected_2019 + expected_2021)
    assert queries.annual_outcomes_build(
        spark, empty_dir, area.root, [2020, 2021]
    ).isEmpty()
    assert to_multiset(area.read(annual.OUTCOMES_TABLE)) == to_multiset(expected_2019)


def test_master_table_assembly_and_summary(spark, town):
    assert to_multiset(
        queries.master_table_assembly(spark, town).drop("quarter_start")
    ) == to_multiset(
        [
            (1, 1, 1, 1, 200, 2, None),
            (2, 0, 0, 1, 700, 0, 7),
            (3, 0, 0, 1, 300, None, None),
            (4, 0, 0, 0, None, None, None),
        ]
    )
    comparison_rows = (
        queries.master_table_summary(spark, town)
        .filter("former_1_year_2021 = 0")
        .collect()
    )
    assert to_multiset(
        row[2:] for row in comparison_rows if row.breakdown in ("total", "region")
    ) == to_multiset(
        [
            ("total", None, None, 2, 1, 0, 1, 2, 500.0, 500.0, 2),
            ("region", "N", None, 1, 1, 0, 1, 1, 700.0, 700.0, 1),
            ("region", None, None, 1, 0, 0, 0, 1, 300.0, 300.0, 1),
        ]
    )


def test_disability_and_qualification_comparisons(spark, town):
    assert to_multiset(
        queries.disability_cohort_comparison(spark, town)
    ) == to_multiset(
        [("former", "under 65", 1, 1, 1.0, 0.5), ("other", "under 65", 1, 0, 0.0, 0.5)]
    )
    assert to_multiset(
        queries.qualification_cohort_comparison(spark, town).drop("quarter_start")
    ) == to_multiset(
        [
            ("former", "none", 1, 1.0, 0),
            ("other", "none", 2, 2 / 3, 0),
            ("other", "7-10", 1, 1 / 3, 1),
        ]
    )
    by_level_df = queries.outcomes_by_disability_level(spark, town, [2021])
    assert to_multiset(
        row[2:]
        for row in by_level_df.filter("func_disability_type = 'seeing'").collect()
    ) == to_multiset(
        [
            (0, "under 65", 1, 700.0, 1.0, 450.0, 0.5),
            (2, "under 65", 1, 200.0, 0.0, 450.0, 0.5),
        ]
    )


def test_weighting_removes_age_confounding(spark, release_of):
    birth_years = [1950] * 30 + [1990] * 10 + [1950] * 20 + [1990] * 60
    payroll_rows = [
        make_payroll_row(uid, f"{year}-06-30", 100 if birth_year == 1950 else 900)
        for uid, birth_year in enumerate(birth_years)
        for year in (2019, 2021)
    ]
    release_dir = release_of(
        person_details=[
            make_resident_row(*person) for person in enumerate(birth_years)
        ],
        payroll=[*map(served, range(40)), *payroll_rows],
    )
    rows = {
        row[:2]: row
        for row in queries.weighted_outcome_comparison(spark, release_dir).collect()
    }
    assert len(rows) == 8
    for year in (2019, 2021):
        assert rows[year, "earnings"][2:6] == (40, 80, 300.0, 700.0)
        assert rows[year, "earnings"].adjusted_gap == pytest.approx(0, abs=1)
        assert rows[year, "degree"][2:] == (0, 0, None, None, None, None)


def test_weighted_comparison_returns_all_rows_for_empty_input(spark, empty_dir):
    comparison_df = queries.weighted_outcome_comparison(spark, empty_dir, [2020])
    assert to_multiset(
        comparison_df.select("ref_year", "n_former", "adjusted_gap")
    ) == to_multiset([(2020, 0, None)] * 4)


def test_time_to_civilian_job_is_censored_at_death_or_end_of_follow_up(
    spark, release_of
):
    payroll_rows = [
        *(served(uid, "2021-01-31") for uid in range(1, 6)),
        served(6, "2021-05-31"),
        make_payroll_row(1, "2021-03-15", 50),
        make_payroll_row(2, "2021-01-31", 50),
        make_payroll_row(2, "2021-06-30", 50),
        make_payroll_row(3, "2021-09-30", 50),
        make_payroll_row(4, "2021-04-30", 50, employer=None),
    ]
    release_dir = release_of(
        payroll=payroll_rows,
        life_events=[make_death_row(3, 2021, 3), make_death_row(5, 2021, 1)],
    )
    assert to_multiset(queries.time_to_civilian_job(spark, release_dir)) == to_multiset(
        [(2, 4, 1, 1, 0.75), (5, 2, 1, 0, 0.375), (16, 1, 0, 1, 0.375)]
    )


def test_former_status_requires_identification_and_one_year_since_service(
    spark, release_of
):
    release_dir = release_of(
        person_details=[make_resident_row(uid, 1940) for uid in range(1, 5)],
        payroll=[served(1, "2013-06-30"), served(2, "2014-06-30")],
        life_events=[make_death_row(1, 2015), make_death_row(1, 2016)],
    )
    assert to_multiset(
        queries.cohort_mortality_comparison(spark, release_dir, [2015, 2016])
    ) == to_multiset(
        [
            (2015, "former", 1, 1, 0.25, 4.0),
            (2015, "other", 3, 0, 0.75, 0.0),
            (2016, "former", 1, 0, 0.0, None),
            (2016, "other", 2, 0, 0.0, None),
        ]
    )


def test_rounding_is_unbiased_and_applied_after_suppression(spark):
    cells_df = spark.range(3000).selectExpr(
        *(f"string(id) AS {name}" for name in confidentiality.CELL_COLUMNS),
        "id AS n",
        "if(id IN (5, 7), 1, NULL) AS n_providers",
        "xxhash64(id) AS cell_key",
    )
    released = {
        int(row.val1): row[-2:]
        for row in confidentiality.suppress_and_round(cells_df, 6).collect()
    }
    assert [released[n] for n in (5, 6, 7)] == [
        ("few people", None),
        (None, 6),
        ("one provider", None),
    ]
    errors = [released[n][1] - n for n in range(8, 3000) if n % 3]
    assert set(errors) == {-2, -1, 1, 2}
    assert sum(abs(error) == 1 for error in errors) / len(errors) == pytest.approx(
        2 / 3, abs=0.04
    )


def test_cells_with_same_people_round_consistently_across_reports(
    spark, release_of, area
):
    uids = range(10)
    release_dir = release_of(
        person_details=[make_resident_row(uid, 1950) for uid in uids],
        person_quarters=[
            dict(uid=uid, quarter_start=day("2021-01-01")) for uid in uids
        ],
        payroll=list(map(served, uids)),
        service_roll=[dict(moh_uid=uid) for uid in uids],
        id_crosswalk=[
            dict(uid=uid, dataset="concordance", moh_uid=uid) for uid in uids
        ],
    )
    cells = queries.confidential_output_release(
        spark, release_dir, area.root, seed=5
    ).collect()
    assert len(cells) == 16 + 11 + 1
    assert {cell.n_released for cell in cells} in ({9}, {12})

    def read_value_columns(export_name):
        csv_path = next(Path(area.root, export_name).glob("*/*.csv"))
        return next(csv.reader(csv_path.read_text().splitlines()))[4:]

    assert read_value_columns(confidentiality.RELEASED_EXPORT) == [
        "suppression",
        "n_released",
    ]
    assert read_value_columns(confidentiality.CHECKER_EXPORT) == ["n", "n_providers"]
