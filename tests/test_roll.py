"""Tests for record linkage of the service roll. All IDs are synthetic."""

from pyspark.sql import functions as F

from cohortkit import Release
from cohortkit.plans.roll import jobs, queries
from cohortkit.plans.service.jobs import COHORT_TABLE
from tests.support.compare import to_multiset

PLACEHOLDER_ID = 999_999_999


def make_roll_row(moh=None, msd=None, swn=None):
    return dict(moh_uid=moh, msd_uid=msd, swn_nbr=swn)


def make_crosswalk_rows(uid, moh=None, msd=None, swn=None):
    """Return the concordance and SWN crosswalk rows for one person."""
    return [
        dict(uid=uid, dataset="concordance", moh_uid=moh, msd_uid=msd),
        dict(uid=uid, dataset="swn", msd_uid=msd, swn_nbr=swn),
    ]


def test_links_require_matching_uids_and_conflicting_rows_require_all_three_ids(
    spark, release_of, area
):
    release_dir = release_of(
        id_crosswalk=[
            row
            for n in range(1, 6)
            for row in make_crosswalk_rows(n, 10 + n, 20 + n, 30 + n)
        ],
        service_roll=[
            make_roll_row(11, 21, 31),
            make_roll_row(11, 21, 31),
            make_roll_row(12, 99),
            make_roll_row(13, 24),
            make_roll_row(15, 25, 35),
            make_roll_row(15, 98),
            make_roll_row(),
        ],
    )
    report_titles = []
    links_df = jobs.link_roll(
        Release(spark, release_dir), area, lambda title, _: report_titles.append(title)
    )
    assert to_multiset(links_df) == to_multiset(
        [
            (1, "3 agency ids - all linked - all uids agree"),
            (2, "2 agency ids - one or more failures to link - all uids agree"),
            (5, "3 agency ids - all linked - all uids agree - id duplicated elsewhere"),
        ]
    )
    assert len(report_titles) == 4


def test_placeholder_id_on_both_sides_is_counted_without_join_explosion(
    spark, release_of
):
    n = 50_000
    release_dir = release_of(
        id_crosswalk=[
            make_crosswalk_rows(uid, PLACEHOLDER_ID, uid)[0] for uid in range(n)
        ],
        service_roll=[make_roll_row(PLACEHOLDER_ID, uid) for uid in range(n)],
    )
    summary_rows = (
        queries.roll_link_summary(spark, release_dir)
        .select("n_distinct_uids", "n")
        .collect()
    )
    assert [tuple(row) for row in summary_rows] == [(1, n), (2, n * n - n)]
    resolved_df = queries.roll_disagreement_resolution(spark, release_dir)
    assert to_multiset(resolved_df.groupBy("n_candidates").count()) == to_multiset(
        [(n, n)]
    )


def test_candidate_is_excluded_only_by_known_birth_year_after_cutoff(spark, release_of):
    release_dir = release_of(
        id_crosswalk=[
            row for n in range(1, 4) for row in make_crosswalk_rows(n, 10 + n, 20 + n)
        ],
        person_details=[dict(uid=1, birth_year=1973), dict(uid=2, birth_year=1974)],
        service_roll=[
            make_roll_row(11, 22),
            make_roll_row(11, 23),
            make_roll_row(11, 21),
        ],
    )
    assert to_multiset(
        queries.roll_disagreement_resolution(spark, release_dir)
    ) == to_multiset([(11, 22, None, 2, 1, 1), (11, 23, None, 2, 2, None)])


def test_profile_of_empty_roll_returns_all_counts_as_zero(spark, empty_dir):
    assert [row.n for row in queries.roll_profile(spark, empty_dir).collect()] == [
        0
    ] * 9


def test_profile_and_link_summary_are_sorted(spark, awkward_dir):
    counts = [row.n for row in queries.roll_profile(spark, awkward_dir).collect()]
    assert counts == sorted(counts, reverse=True)
    sort_keys = [
        (row.bad_id_flag, row.n_distinct_uids, -row.n_agency_ids, -row.n)
        for row in queries.roll_link_summary(spark, awkward_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_summary_builds_missing_tables_and_reuses_existing_ones(spark, empty_dir, area):
    area.write(
        jobs.LINKS_TABLE, spark.range(2).select(F.lit(7).cast("bigint").alias("uid"))
    )
    summary_df = jobs.summarise_roll(Release(spark, empty_dir), area)
    assert area.has(COHORT_TABLE)
    assert to_multiset(summary_df.select("val1", "n")) == to_multiset(
        [("Not in population", 1), ("0-0", 1)]
    )
