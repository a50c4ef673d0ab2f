"""Test approximate aggregates against exact results, and the quarantine of malformed rows."""

import json
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from cohortkit.plans.coverage import queries
from cohortkit.plans.coverage.estimates import QUARTILES, STACKED_TABLES, WHOLE_TABLES
from cohortkit.plans.coverage.validation import QUARANTINE_TABLE
from tests.support.compare import fetch_rows

HEADCOUNTS_SQL = """
SELECT employer_id, year(period_date) AS pay_year, count(*), count(DISTINCT uid)
FROM payroll WHERE gross > 5 AND employer_id IS NOT NULL GROUP BY employer_id, ROLLUP (pay_year)
"""

EARNINGS_SQL = """
WITH years AS (
    SELECT uid, year(period_date) AS pay_year, sum(gross) AS earnings,
           bool_or(employer_id = 7600001) AS serving
    FROM payroll WHERE gross > 5 GROUP BY ALL
)
SELECT pay_year,
       CASE WHEN serving THEN 'serving'
            WHEN EXISTS (FROM years e WHERE e.uid = y.uid AND e.pay_year < y.pay_year AND e.serving)
            THEN 'former' ELSE 'other' END AS status,
       list(earnings ORDER BY earnings)
FROM years y GROUP BY pay_year, status
"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def release(request):
    return request.getfixturevalue(request.param)


def test_headcounts_are_within_five_percent(spark, release):
    rows = queries.approx_employer_headcounts(spark, release).collect()
    exact = {
        (employer, year): counts
        for employer, year, *counts in fetch_rows(release, HEADCOUNTS_SQL)
    }
    assert len(rows) == len(exact)
    for row in rows:
        n_rows, n_people = exact[row.employer_id, row.pay_year]
        assert row.n_rows == n_rows
        assert row.approx_people == pytest.approx(n_people, rel=0.05)


def test_quartiles_are_observed_values_within_one_percent_rank_error(spark, release):
    rows = queries.approx_earnings_quantiles(spark, release).collect()
    exact = {
        (year, status): earnings
        for year, status, earnings in fetch_rows(release, EARNINGS_SQL)
    }
    assert len(rows) == len(exact)
    for row in rows:
        earnings = exact[row.pay_year, row.service_status]
        assert row.n_people == len(earnings)
        for name, quantile in QUARTILES.items():
            assert row[name] in earnings
            assert bisect_right(earnings, row[name]) >= (quantile - 0.01) * len(
                earnings
            )
            assert bisect_left(earnings, row[name]) <= (quantile + 0.01) * len(earnings)


def test_overlap_error_is_within_five_percent_of_union_size(spark, release):
    members_sql = " UNION ALL ".join(
        [
            *(f"SELECT dataset, uid FROM {table}" for table in STACKED_TABLES),
            *(f"SELECT '{table}', uid FROM {table}" for table in WHOLE_TABLES),
        ]
    )
    by_dataset_sql = (
        f"SELECT dataset, list(uid) FROM ({members_sql}) WHERE uid NOTNULL GROUP BY ALL"
    )
    uids_by_dataset = {
        dataset: set(uids) for dataset, uids in fetch_rows(release, by_dataset_sql)
    }
    rows = queries.approx_dataset_overlap(spark, release).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(uids_by_dataset), 2)
    )
    for row in rows:
        a = uids_by_dataset[row.dataset_a]
        b = uids_by_dataset[row.dataset_b]
        assert (row.approx_a, row.approx_b) == pytest.approx((len(a), len(b)), rel=0.05)
        assert abs(row.approx_both - len(a & b)) <= 0.05 * len(a | b)


def test_invalid_rows_are_quarantined_once_per_failed_check(spark, release_of, area):
    # Synthetic row that fails two checks.
    malformed = dict(uid=1, dataset="school", provider_code="N/A", award_year=0)
    link = dict(uid=2, dataset="swn", swn_nbr=5)
    release = release_of(
        education_records=[malformed, dict(uid=3, dataset="school")],
        id_crosswalk=[link, link],
    )
    report = queries.source_validation_report(spark, release, area.root).collect()
    assert len(report) == 9
    assert sum(row.n_bad for row in report) == 4
    quarantined = area.read(QUARANTINE_TABLE).collect()
    assert sorted(
        (row.check_name, json.loads(row.source_row)["uid"]) for row in quarantined
    ) == [
        ("award_year", 1),
        ("provider_code", 1),
        ("swn_nbr", 2),
        ("swn_nbr", 2),
    ]
