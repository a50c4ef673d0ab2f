"""Tests for roll and cohort reports against hand-computed results. All IDs are synthetic."""

from cohortkit import Release
from cohortkit.plans.roll import queries, recall
from cohortkit.plans.service.cohort import SOURCES
from cohortkit.plans.service.reports import demographic_tables
from tests.support.compare import to_multiset
from tests.support.releases import day

ROLL_IDS = [
    (11, 21, 31),
    (11, 21, 31),
    (11, 22, None),
    (12, None, None),
    (12, None, None),
    (13, None, None),
    (None, 21, 32),
    (None, None, None),
]


def make_roll_rows(id_tuples):
    return [dict(zip(("moh_uid", "msd_uid", "swn_nbr"), ids)) for ids in id_tuples]


def make_resident_row(uid, start_date, end_date, **details):
    spell = dict(start_date=day(start_date), end_date=day(end_date))
    return dict(uid=uid, resident_spells=[spell], **details)


def test_profile_counts_distinct_rows_by_non_null_ids(spark, release_of):
    assert dict(
        queries.roll_profile(
            spark, release_of(service_roll=make_roll_rows(ROLL_IDS))
        ).collect()
    ) == {
        "Count of rows": 8,
        "Count of distinct rows": 6,
        "Rows identified only by swn": 0,
        "Rows identified only by msd": 0,
        "Rows identified only by moh": 2,
        "Rows identified by swn and msd": 1,
        "Rows identified by swn and moh": 0,
        "Rows identified by msd and moh": 1,
        "Rows identified by all three": 1,
    }


def test_null_ids_match_as_duplicates_and_do_not_conflict(spark, release_of):
    release_dir = release_of(service_roll=make_roll_rows(ROLL_IDS))
    duplicates = [(11, 21, 31, 2), (12, None, None, 2)]
    assert to_multiset(queries.roll_duplicate_rows(spark, release_dir)) == to_multiset(
        duplicates * 2
    )
    assert to_multiset(queries.roll_conflicting_ids(spark, release_dir)) == to_multiset(
        [("moh", 11, 1, 2, 1), ("msd", 21, 1, 1, 2)]
    )


def test_one_day_overlap_with_report_year_counts_as_resident(spark, release_of):
    release_dir = release_of(
        service_roll=make_roll_rows([(11, None, None), (12, None, None)]),
        id_crosswalk=[
            dict(uid=n, dataset="concordance", moh_uid=10 + n) for n in (1, 2)
        ],
        person_details=[
            make_resident_row(1, "2000-01-01", "2021-01-01", spine_ind=1),
            make_resident_row(2, "2000-01-01", "2020-12-31", spine_ind=0),
        ],
    )
    assert to_multiset(queries.roll_cohort_flags(spark, release_dir)) == to_multiset(
        [(1, 1, 1, 0, 0), (2, 0, 0, 0, 0)]
    )


def test_recall_deduplicates_people_and_includes_unmatched_members(spark):
    a, b, c, *_ = SOURCES
    members_df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "uid long")
    evidence_df = spark.createDataFrame(
        [(1, a), (1, a), (1, b), (2, a), (3, b), (8, a), (8, b), (8, c), (9, a)],
        "uid long, source string",
    )
    assert to_multiset(
        recall.compute_recall_by_source(members_df, evidence_df)
    ) == to_multiset([(a, 4, 2, 1, 0.5), (b, 3, 2, 1, 0.5), (c, 1, 0, 0, 0.0)])
    assert to_multiset(
        recall.compute_recall_by_threshold(members_df, evidence_df)
    ) == to_multiset([(1, 5, 3, 0.75), (2, 2, 1, 0.25), (3, 1, 0, 0.0)])


def test_demographics_count_resident_former_members_per_year(spark, release_of):
    release_dir = release_of(
        person_details=[
            make_resident_row(
                1,
                "2000-01-01",
                "2030-01-01",
                birth_year=1930,
                sex_code=1,
                ethnicity_2=1,
            ),
            make_resident_row(
                2,
                "2000-01-01",
                "2030-01-01",
                birth_year=1931,
                sex_code=2,
                ethnicity_2=1,
            ),
            make_resident_row(3, "2000-01-01", "2019-01-01", sex_code=1, ethnicity_2=0),
            make_resident_row(
                4, "2000-01-01", "2030-01-01", birth_year=1980, sex_code=2
            ),
            make_resident_row(
                5, "2000-01-01", "2030-01-01", birth_year=1980, sex_code=2
            ),
        ]
    )
    cohort_df = spark.createDataFrame(
        [(1, 1, 1), (2, 0, 1), (3, 1, 1), (4, 0, 0), (6, 1, 1)],
        "uid long, former_1_year_2019 int, former_1_year_2021 int",
    )
    demographics_df = demographic_tables(
        cohort_df, Release(spark, release_dir)["person_details"]
    )
    assert to_multiset(
        demographics_df.filter("col1 IN ('Age', 'Sex', 'Maori')")
    ) == to_multiset(
        [
            (2019, "Age", "89", 1),
            (2019, "Age", None, 1),
            (2019, "Sex", "1", 2),
            (2019, "Maori", "0", 1),
            (2019, "Maori", "1", 1),
            (2021, "Age", "90+", 2),
            (2021, "Sex", "1", 1),
            (2021, "Sex", "2", 1),
            (2021, "Maori", "1", 2),
        ]
    )
