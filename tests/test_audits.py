"""Test linkage audits, occupation text audits and published views against hand-computed results."""

import pytest

from cohortkit.plans.occupations import queries as occupations
from cohortkit.plans.refresh.queries import project_views_publish
from cohortkit.plans.roll import queries as roll
from tests.support.compare import to_multiset
from tests.support.releases import day, write_release


@pytest.fixture(scope="module")
def tangled_roll(spark, tmp_path_factory):
    """Write a release with conflicting IDs on the roll.

    Health ID 1 is paired with two welfare IDs, and the crosswalks disagree on the second.
    """
    return write_release(
        tmp_path_factory.mktemp("tangled"),
        service_roll=[
            *[dict(moh_uid=1, msd_uid=10, swn_nbr=100)] * 2,
            dict(moh_uid=1, msd_uid=20),
            dict(msd_uid=30, swn_nbr=200),
            dict(),
        ],
        id_crosswalk=[
            dict(uid=7, dataset="concordance", moh_uid=1, msd_uid=10),
            dict(uid=7, dataset="swn", msd_uid=10, swn_nbr=100),
            dict(uid=8, dataset="concordance", msd_uid=20),
            *[dict(uid=9, dataset="swn", msd_uid=20, swn_nbr=200)] * 2,
        ],
    )


def test_crosswalk_agreement_counts(spark, tangled_roll):
    assert to_multiset(
        roll.roll_crosswalk_agreement(spark, tangled_roll)
    ) == to_multiset(
        [
            ("concordance_vs_swn", "Match", 1),
            ("concordance_vs_swn", "Different", 1),
            ("concordance_vs_swn", "Both null", 1),
            ("msd_vs_swn", "Match", 1),
            ("msd_vs_swn", "Only msd_uid matches", 1),
            ("msd_vs_swn", "Only swn_nbr matches", 1),
            ("msd_vs_swn", "Both null", 0),
        ]
    )


def test_link_checks(spark, tangled_roll):
    assert to_multiset(roll.roll_link_checks(spark, tangled_roll)) == to_multiset(
        [
            (1, 10, 100, *(1, 1, 2, 1, 1, 1), 1, *(7, 7, 7), 3, 0, 3, 1),
            (1, 20, None, *(1, 0, 2, 1, 0, 0), 1, *(7, 8, None), 2, 0, 2, 2),
            *[(None, 30, 200, *(0, 1, 0, 0, 0, 1), 0, *(None, None, 9), 2, 1, 1, 1)]
            * 2,
            (None, None, None, *[0] * 6, 0, *[None] * 3, 0, 0, 0, 0),
        ]
    )


def test_occupation_text_audit_and_frequencies(spark, release_of):
    def make_agency_row(uid, text, code=None, dataset="hospital"):
        return dict(
            uid=uid, dataset=dataset, occupation_text=text, occupation_code=code
        )

    army_rows = [
        make_agency_row(1, "Army cook", "5155 "),
        *(make_agency_row(uid, "ARMY COOK ", "5155") for uid in (1, 2)),
    ]
    other_rows = [
        make_agency_row(3, "barmy"),
        make_agency_row(4, "army cook", dataset="accident"),
        make_agency_row(5, " "),
    ]
    release_dir = release_of(
        agency_records=[*army_rows, *other_rows, *[make_agency_row(6, "Baker")] * 1196],
        life_events=[dict(dataset="birth", party1_text="Clerk", party2_text="clerk ")],
    )
    assert to_multiset(
        occupations.occupation_text_audit(spark, release_dir)
    ) == to_multiset([("5155", "army cook", 2), (None, "barmy", 1)])
    assert to_multiset(
        occupations.approx_frequent_occupation_texts(spark, release_dir)
    ) == to_multiset(
        [
            ("hospital", "baker", 1196, 1200),
            ("hospital", "army cook", 3, 1200),
            ("registry", "clerk", 2, 2),
        ]
    )


def test_published_view_contents(spark, release_of):
    base_assessment = dict(uid=1, dataset="aged_care", assessment_type="HC")
    release_dir = release_of(
        health_assessments=[
            dict(base_assessment, assessment_date=day("2015-01-01"), hearing=3),
            dict(base_assessment, assessment_date=day("2016-01-01"), hearing=4),
            dict(base_assessment, assessment_date=day("2017-01-01"), vision=0),
        ],
        education_records=[
            dict(uid=2, dataset="tertiary", award_year=year, level_code=level)
            for year, level in [(2010, 4), (2012, 7), (2014, 5)]
        ],
    )
    empty_measures = ("walking", "remembering", "washing", "communication")
    assert to_multiset(project_views_publish(spark, release_dir)) == to_multiset(
        [
            ("disability_hearing", 2, 2, 1, 1),
            ("disability_seeing", 0, 1, 1, 1),
            ("disability_any", 2, 2, 1, 0),
            ("disability_any", 0, 1, 1, 1),
            ("qualification_quarters", 4, 1, 1, 0),
            ("qualification_quarters", 7, 1, 1, 1),
            *((f"disability_{measure}", None, 0, 0, 0) for measure in empty_measures),
        ]
    )
