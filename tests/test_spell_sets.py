"""Tests for sweep-line set operations on spells, time at risk and earnings after service."""

import random
from datetime import date, timedelta

from cohortkit.functions.dates import OPEN_END_DATE
from cohortkit.operators import spell_sets
from cohortkit.plans.outcomes import exposure, queries
from tests.support.compare import to_multiset
from tests.support.plans import get_executed_plan
from tests.support.releases import day
from tests.support.rows import (
    make_benefit_row,
    make_death_row,
    make_payroll_row,
    make_resident_row,
    served,
)

SPELLS_SCHEMA = "uid long, start_date date, end_date date"


def days_of(spells):
    dated_spells = [spell for spell in spells if all(spell[1:])]
    return {
        (uid, start + timedelta(n))
        for uid, start, end in dated_spells
        for n in range((end - start).days + 1)
    }


def find_consecutive_date_ranges(person_days):
    for uid, start in person_days:
        if (uid, start - timedelta(1)) not in person_days:
            end = start
            while (uid, end + timedelta(1)) in person_days:
                end += timedelta(1)
            yield uid, start, end


def test_set_operations_match_day_level_reference(spark):
    rng = random.Random(1)

    def make_random_spell():
        start = date(2020, 2, 1) + timedelta(rng.randrange(40))
        end = start + timedelta(rng.randrange(-2, 12))
        return rng.choice([*range(30), None]), *rng.choice(
            [(start, end)] * 9 + [(None, end)]
        )

    spell_lists = [[make_random_spell() for _ in range(150)] for _ in range(3)]
    a, b, c = map(days_of, spell_lists)
    a_df, b_df, c_df = (
        spark.createDataFrame(rows * 2, SPELLS_SCHEMA) for rows in spell_lists
    )
    assert to_multiset(spell_sets.union(a_df, b_df)) == to_multiset(
        find_consecutive_date_ranges(a | b)
    )
    assert to_multiset(spell_sets.intersection(a_df, b_df, c_df)) == to_multiset(
        find_consecutive_date_ranges(a & b & c)
    )
    assert to_multiset(spell_sets.subtract_spells(a_df, b_df)) == to_multiset(
        find_consecutive_date_ranges(a - b)
    )


def test_subtract_spells_handles_extreme_dates_and_many_duplicates(spark):
    unbounded_df = spark.createDataFrame([(1, date.min, OPEN_END_DATE)], SPELLS_SCHEMA)
    duplicates_df = spark.range(300_000).selectExpr(
        "1L uid",
        "DATE '2020-01-01' + int(id % 3) start_date",
        "DATE '2020-01-31' end_date",
    )
    result_df = spell_sets.subtract_spells(unbounded_df, duplicates_df)
    assert to_multiset(result_df) == to_multiset(
        [(1, date.min, day("2019-12-31")), (1, day("2020-02-01"), OPEN_END_DATE)]
    )
    assert "Join" not in get_executed_plan(
        result_df
    ) and "partial_sum" in get_executed_plan(result_df)


def test_time_at_risk_handles_return_to_service_emigration_and_death(
    spark, release_of, area, capsys
):
    def make_admission_row(event_date):
        return dict(uid=1, dataset="hospital", event_date=day(event_date))

    def make_assessment_row(assessment_date, hearing):
        base_row = dict(uid=1, dataset="aged_care", assessment_type="HC")
        return dict(base_row, assessment_date=day(assessment_date), hearing=hearing)

    person = make_resident_row(1, 1950, until="2015-12-31")
    person["resident_spells"] += (
        make_resident_row(1, 1950, since="2017-01-01")["resident_spells"] * 2
    )
    release_dir = release_of(
        person_details=[person, make_resident_row(2, 1950)],
        payroll=[served(1, "2014-01-15"), served(1, "2014-04-30")],
        health_assessments=[
            make_assessment_row("2017-01-11", 3),
            make_assessment_row("2017-01-21", 4),
        ],
        life_events=[make_death_row(1, 2017, 2), make_death_row(1, 2019)],
        agency_records=list(
            map(
                make_admission_row,
                ["2014-01-31", "2014-02-01", "2014-02-01", "2017-02-28"],
            )
        ),
    )
    expected = [
        (1, day("2014-02-01"), day("2014-03-31"), None, 59, 1),
        (1, day("2014-05-01"), day("2015-12-31"), None, 610, 0),
        (1, day("2017-01-01"), day("2017-01-10"), None, 10, 0),
        (1, day("2017-01-11"), day("2017-02-28"), 2, 49, 1),
    ]
    assert to_multiset(
        queries.time_at_risk_build(spark, release_dir, area.root)
    ) == to_multiset(expected)
    rates_df = area.read(exposure.RATES_TABLE).drop("admissions_per_1000_years")
    assert to_multiset(rates_df) == to_multiset([(None, 1, 679, 1), (2, 1, 49, 1)])
    assert "679" in capsys.readouterr().out

    queries.time_at_risk_build(
        spark, release_dir, area.root, day("2017-02-01"), day("2017-02-01")
    )
    one_day_spell = (1, day("2017-02-01"), day("2017-02-01"), 2, 1, 0)
    assert to_multiset(area.read(exposure.SPELLS_TABLE)) == to_multiset([one_day_spell])


def test_earnings_after_service_match_hand_computed_values(spark, release_of):
    release_dir = release_of(
        payroll=[
            *(served(uid, "2020-03-31") for uid in (1, 2)),
            make_payroll_row(1, "2019-03-31", 999),
            make_payroll_row(1, "2019-04-01", 100),
            *[make_payroll_row(1, "2021-03-31", 150)] * 2,
            make_payroll_row(1, "2021-04-01", 5),
            make_payroll_row(2, "2020-04-01", 50),
            served(3, "2012-11-30"),
            served(4, "2021-05-01"),
        ],
        benefit_payments=[
            make_benefit_row(1, "2021-03-31", "2021-04-01"),
            make_benefit_row(2, "2020-06-01", None),
        ],
        life_events=[make_death_row(2, 2022, 3)],
    )
    assert to_multiset(
        queries.earnings_after_service(spark, release_dir)
    ) == to_multiset(
        [
            (2020, 0, 2, 2, 0, 150.0, 1.0),
            (2020, 1, 2, 2, 1, 175.0, 1.0),
            (2020, 2, 1, 0, 1, 0.0, 0.0),
        ]
    )
