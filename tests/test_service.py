"""Tests for the signal, payroll, pension and cohort rules, using hand-written rows."""

from datetime import UTC, datetime
from decimal import Decimal

from cohortkit import Release
from cohortkit.plans.service import cohort, jobs, queries, sql
from cohortkit.plans.service.rules import ServiceRules
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.releases import day

LATER_LOAD_TIME = datetime(2021, 1, 1, tzinfo=UTC)


def make_payroll_row(uid, date, gross=100, employer=7600001):
    return dict(
        uid=uid, employer_id=employer, period_date=day(date), gross=Decimal(gross)
    )


def test_labour_survey_does_not_flag_occupation_on_coding_cutover_date(
    spark, release_of
):
    base_response = dict(
        dataset="labour", occupation_code="441111", industry_code="O760000"
    )
    rows = [
        dict(base_response, uid=n, response_date=day(date))
        for n, date in enumerate(
            ["2008-12-31", "2016-03-31", "2016-04-01", "2016-04-02"]
        )
    ]
    signals_df = queries.labour_survey_signals(spark, release_of(survey_responses=rows))
    assert to_multiset(
        signals_df.select("uid", "occ_flag", "occ_standard")
    ) == to_multiset(
        [
            (1, 0, "ANZSCO 2006 3-digit"),
            (2, 0, "ANZSCO 2006 6-digit"),
            (3, 1, "ANZSCO 2006 6-digit"),
        ]
    )


def test_hospital_signals_match_on_occupation_code_or_text(spark, release_of):
    admissions = [
        (1, "0111 ", "BAKER"),
        (2, "999", "Ex Navy "),
        (3, "999", "BAKER"),
        (4, "5155", None),
    ]
    release_dir = release_of(
        agency_records=[
            dict(
                dataset="hospital", uid=uid, occupation_code=code, occupation_text=text
            )
            for uid, code, text in admissions
        ],
        occupation_lookup=[
            dict(
                dataset="hospital",
                occ_text_raw="EX NAVY",
                service_related=1,
                ex_service=1,
            ),
            dict(
                dataset="hospital",
                occ_text_raw="baker",
                service_related=0,
                ex_service=0,
            ),
            dict(dataset="registry", occ_text_raw="baker", service_related=1),
        ],
    )
    signals_df = queries.hospital_signals(spark, release_dir).select(
        "uid", "occ_code", "ex_service"
    )
    assert to_multiset(signals_df) == to_multiset(
        [(1, "0111 ", 0), (2, "Ex Navy ", 1), (4, "5155", None)]
    )


def test_final_year_window_ending_on_leap_day_starts_on_28_february(spark, release_of):
    payroll = [
        make_payroll_row(1, "2019-02-27", 1000),
        make_payroll_row(1, "2019-02-28", 200),
        make_payroll_row(1, "2020-02-29", 30),
        make_payroll_row(1, "2020-02-29", 30),
        make_payroll_row(1, "2021-06-30", 5),
        make_payroll_row(1, "2021-06-30", employer=1),
    ]
    (row,) = queries.payroll_tenure(spark, release_of(payroll=payroll)).collect()
    assert tuple(row) == (1, day("2019-02-27"), day("2020-02-29"), 260, 1, 0, 1, None)


def test_spells_split_on_missing_month_but_not_on_year_boundary(spark, release_of):
    payroll = [
        make_payroll_row(1, date) for date in ("2019-12-01", "2020-01-31", "2020-03-15")
    ]
    assert to_multiset(
        queries.payroll_service_spells(spark, release_of(payroll=payroll))
    ) == to_multiset(
        [
            (1, 1, day("2019-12-01"), day("2020-01-31"), 2, 200),
            (1, 2, day("2020-03-01"), day("2020-03-31"), 1, 100),
        ]
    )


def test_employers_with_equal_headcounts_share_a_rank(spark, release_of):
    uid_employer_pairs = [(1, 10), (2, 10), (1, 20), (3, 20), (4, 30), (9, 30)]
    release_dir = release_of(
        survey_responses=[
            dict(dataset="census_2018", uid=uid, occupation_code="441111")
            for uid in range(1, 6)
        ],
        payroll=[
            make_payroll_row(uid, "2018-03-31", employer=employer)
            for uid, employer in uid_employer_pairs
        ],
    )
    assert to_multiset(
        queries.defence_employer_discovery(spark, release_dir)
    ) == to_multiset([(10, 2, 0.5, 1), (20, 2, 0.5, 1), (30, 1, 0.25, 3)])


def test_flag_is_zero_for_non_matching_record_and_null_for_missing_record(
    spark, release_of
):
    census_row = dict(dataset="census_2013", uid=1, industry_code="O760000")
    cohort_df = cohort.build_service_cohort(
        Release(spark, release_of(survey_responses=[census_row]))
    )
    label_cols = {
        "loose": cohort.source_label(),
        "strict": cohort.source_label(strict=True),
    }
    (person,) = cohort_df.withColumns(label_cols).collect()
    assert (person.occ_cen13, person.ind_cen13, person.occ_cen18) == (0, 1, None)
    assert (person.ir_prevemployee, person.former_2021) == (None, 1)
    assert (person.loose, person.strict) == ("Occupation and industry", "Only industry")


def test_cohort_job_applies_rules_and_overwrites_tables_on_rerun(
    spark, release_of, area
):
    release = Release(
        spark,
        release_of(
            payroll=[
                make_payroll_row(1, "2018-06-30"),
                make_payroll_row(2, "2018-06-30", employer=5),
            ],
            benefit_payments=[dict(uid=3, tier=1, serv_code="179")],
        ),
    )

    def read_uids_per_table():
        return [
            {row.uid for row in area.read(table).collect()} for table in jobs.TABLES
        ]

    jobs.build_cohort(release, area)
    assert read_uids_per_table() == [{1}, {1}, set()]

    rules = ServiceRules.from_toml("""
        employer_ids = [5]
        pension_codes = ["179"]
        former_cutoffs = {former_2019 = 2018-06-30}
        """)
    jobs.build_cohort(release, area, rules)
    assert read_uids_per_table() == [{2, 3}, {3}, {3}]


def test_upsert_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, area):
    first_run_df = queries.cohort_release_upsert(spark, awkward_dir, area.root)
    assert {row.merge_action for row in first_run_df.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    second_run_df = queries.cohort_release_upsert(spark, awkward_dir, area.root)
    assert {row.merge_action for row in second_run_df.collect()} == {"unchanged"}
    assert_matches_sql(area.read(jobs.COHORT_TABLE), awkward_dir, sql.SERVICE_COHORT)


def test_upsert_joins_existing_visa_occupation_to_late_arriving_decision(
    spark, release_of
):
    visa_keys = dict(uid=1, application_uid=7)
    records = [
        dict(
            visa_keys, dataset="visa_occupation", scheme_code=0, occupation_code="51551"
        ),
        dict(visa_keys, dataset="visa_decision", received_at=LATER_LOAD_TIME),
    ]
    changes_df = queries.cohort_release_upsert(
        spark, release_of(agency_records=records)
    )
    assert to_multiset(changes_df) == to_multiset([(1, "inserted", None, None, 1)])


def test_exit_bounds_use_payroll_signals_pensions_and_death(spark, release_of):
    def make_border_row(uid, date):
        return dict(
            dataset="border", uid=uid, occupation_code="4411", event_date=day(date)
        )

    base_death = dict(
        dataset="death", event_year=2010, event_month=2, deceased_text="soldier"
    )
    release_dir = release_of(
        payroll=[
            make_payroll_row(1, "2015-01-31"),
            make_payroll_row(2, "2022-05-31"),
            make_payroll_row(3, "2018-06-30"),
        ],
        benefit_payments=[
            dict(uid=uid, tier=1, serv_code="181", start_date=day("2005-01-01"))
            for uid in (3, 4)
        ],
        agency_records=[
            make_border_row(4, "2001-07-01"),
            make_border_row(4, "1999-01-01"),
        ],
        life_events=[
            dict(base_death, deceased_uid=5),
            dict(base_death, deceased_uid=9, deceased_text="baker"),
            dict(
                dataset="marriage",
                event_date=day("1990-01-01"),
                party1_uid=6,
                party1_text="army",
            ),
        ],
        occupation_lookup=[
            dict(
                dataset="registry",
                occ_text_raw="soldier",
                service_related=1,
                ex_service=0,
            ),
            dict(dataset="registry", occ_text_raw="army", service_related=1),
        ],
    )
    assert to_multiset(queries.service_exit_bounds(spark, release_dir)) == to_multiset(
        [
            (1, day("2015-01-31"), day("2015-02-28"), 0),
            (2, day("2022-05-31"), None, 0),
            (3, day("2018-06-30"), day("2018-07-31"), 1),
            (4, day("2001-07-01"), day("2005-01-01"), 0),
            (5, None, day("2010-02-28"), 0),
            (6, None, None, 0),
        ]
    )


def test_classification_eras_include_eras_without_military_codes(spark, release_of):
    crossings = [
        (1, "123", "1997-07-01"),
        (2, "999 ", "2009-06-30"),
        (1, "4411", "2009-07-01"),
    ]
    crossings += [
        (1, "2222", "2018-10-23"),
        (1, "x", "2000-01-01"),
        (1, None, "1990-01-01"),
    ]
    visa_keys = dict(uid=1, application_uid=7)
    records = [
        *(
            dict(dataset="border", uid=uid, occupation_code=code, event_date=day(date))
            for uid, code, date in crossings
        ),
        dict(
            visa_keys, dataset="visa_occupation", scheme_code=0, occupation_code="12345"
        ),
        dict(visa_keys, dataset="visa_decision", event_date=day("2003-03-03")),
    ]
    assert to_multiset(
        queries.signal_classification_eras(spark, release_of(agency_records=records))
    ) == to_multiset(
        [
            ("Cust", "3-digit", day("1997-07-01"), day("2009-06-30"), 2, 2),
            ("Cust", "4-digit", day("2009-07-01"), day("2018-10-23"), 2, 1),
            ("Cust", "malformed", day("2000-01-01"), day("2000-01-01"), 1, 1),
            ("IMMIG", "scheme 0 5-digit", day("2003-03-03"), day("2003-03-03"), 1, 1),
        ]
    )


def test_pension_codes_count_only_in_matching_tier(spark, release_of):
    january = day("2010-01-01")
    march = day("2010-03-01")
    june = day("2010-06-01")
    daily_payment = dict(
        uid=1, serv_code="181", period_nbr=10, daily_gross=Decimal("2.50")
    )
    release_dir = release_of(
        benefit_payments=[
            dict(daily_payment, tier=1, start_date=january, end_date=march),
            dict(
                daily_payment, tier=1, start_date=march, end_date=june, serv_code="181 "
            ),
            dict(daily_payment, tier=2, start_date=june),
            dict(
                uid=1,
                tier=3,
                serv_code="250",
                start_date=june,
                end_date=march,
                amount=Decimal(70),
            ),
            dict(uid=2, tier=1, serv_code="100"),
        ]
    )
    payments_df = queries.pension_payments(spark, release_dir).select(
        "tier", "length_days", "total_payment"
    )
    assert to_multiset(payments_df) == to_multiset(
        [(1, 10, 25), (1, 10, 25), (3, -92, 70)]
    )
    assert to_multiset(queries.pension_summary(spark, release_dir)) == to_multiset(
        [(1, 1, january, 0, None, 1, june, 1)]
    )
    assert to_multiset(
        queries.pension_receipt_ranges(spark, release_dir)
    ) == to_multiset([(1, "181", january, june), (1, "250", june, march)])
    audit_df = queries.pension_code_audit(spark, release_dir).select(
        "tier", "n_payments", "counted"
    )
    assert to_multiset(audit_df) == to_multiset([(1, 2, 1), (2, 1, 0), (3, 1, 1)])


def test_signal_reports_combine_multiple_sources(spark, release_of):
    def make_agency_row(dataset, uid, date, **fields):
        return dict(dataset=dataset, uid=uid, event_date=day(date), **fields)

    release_dir = release_of(
        survey_responses=[
            dict(dataset="census_2013", uid=1, occupation_code="441111"),
            dict(
                dataset="social",
                uid=3,
                occupation_code="139111",
                response_date=day("2018-05-01"),
            ),
        ],
        agency_records=[
            make_agency_row(
                "accident", 1, "2016-01-01", occupation_text="Armed Forces"
            ),
            make_agency_row("border", 1, "2020-01-01", occupation_code="4411"),
            make_agency_row("border", 2, "2011-01-01", occupation_code="441111"),
        ],
        payroll=[make_payroll_row(1, "2015-01-31"), make_payroll_row(1, "2019-01-31")],
    )
    signals_df = queries.service_signals(spark, release_dir).select(
        "uid", "source", "occ_code"
    )
    assert to_multiset(signals_df) == to_multiset(
        [(1, "CEN13", "441111"), (1, "ACC", "51551"), (1, "Cust", "4411")]
        + [(2, "Cust", "441111"), (3, "GSS18", "139111")]
    )
    assert to_multiset(
        queries.cohort_first_identification(spark, release_dir)
    ) == to_multiset(
        [
            (1, day("2013-03-05"), "CEN13", 4),
            (2, day("2011-01-01"), "Cust", 1),
            (3, day("2018-05-01"), "GSS18", 1),
        ]
    )
    assert to_multiset(
        queries.signal_payroll_timing(spark, release_dir).select("source", "timing")
    ) == to_multiset(
        [("CEN13", "before"), ("ACC", "during"), ("Cust", "after")]
        + [("Cust", "never paid"), ("GSS18", "never paid")]
    )
    overlap = to_multiset(queries.cohort_source_overlap(spark, release_dir))
    assert len(overlap) == 10 and ("Cust", "IR", 2, 1, 1, 0.5) in overlap


def test_hospital_signals_apply_custom_rules(spark, release_of):
    admissions = [
        dict(dataset="hospital", uid=uid, occupation_code=code)
        for uid, code in enumerate(["0111", "7"])
    ]
    rules = ServiceRules(hospital_1990_occupations=("7",))
    signals_df = queries.hospital_signals(
        spark, release_of(agency_records=admissions), rules
    )
    assert to_multiset(signals_df.select("uid")) == to_multiset([(1,)])
