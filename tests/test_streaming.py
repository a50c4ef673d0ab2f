"""Tests for streaming queries across restarts and batch replays."""

import re
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from cohortkit import ProjectArea
from cohortkit.functions.dates import OPEN_END_DATE
from cohortkit.sources.schemas import SCHEMAS
from cohortkit.streaming import aged_care, employer_totals, signals, tenure
from cohortkit.streaming.runtime import STATE_STORE_CONFIG, read_delivery_stream
from tests.support.compare import to_multiset
from tests.support.plans import get_executed_plan
from tests.support.releases import day, write_table


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes rows to an input file and runs a new query to completion.

    If ``crash_after`` names a ``ProjectArea`` write method, the first attempt fails after that
    write but before Spark commits the batch, so the batch is replayed on restart.
    """
    input_dir = tmp_path / "inbox"
    file_counter = count()

    def write_and_process(start_query, table, rows, crash_after=None):
        write_table(input_dir / f"{next(file_counter)}.parquet", table, rows)
        if crash_after:
            original_write = getattr(ProjectArea, crash_after)

            def write_and_crash(*args):
                original_write(*args)
                raise RuntimeError("made-up crash")

            with monkeypatch.context() as patch:
                patch.setattr(ProjectArea, crash_after, write_and_crash)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    start_query(
                        read_delivery_stream(spark, table, str(input_dir))
                    ).awaitTermination()
        start_query(
            read_delivery_stream(spark, table, str(input_dir))
        ).awaitTermination()

    return write_and_process


def make_payroll_row(
    uid, period_date, gross, received_at="2020-01-01", employer=7600001
):
    return dict(
        uid=uid,
        employer_id=employer,
        period_date=day(period_date),
        gross=gross and Decimal(gross),
        received_at=datetime.fromisoformat(received_at).replace(tzinfo=UTC),
    )


def test_tenure_slides_final_year_window_and_counts_replayed_batch_once(area, deliver):
    def start_query(stream_df):
        return tenure.start_tenure(stream_df, area)

    deliver(
        start_query,
        "payroll",
        [
            make_payroll_row(1, "2020-04-30", 1000),
            make_payroll_row(1, "2020-05-31", 200),
        ],
    )
    deliver(
        start_query,
        "payroll",
        [make_payroll_row(1, "2021-05-31", 30), make_payroll_row(2, "2019-01-31", 7)],
        "upsert",
    )
    deliver(
        start_query,
        "payroll",
        [
            make_payroll_row(1, "2015-01-31", 9000),
            make_payroll_row(1, "2021-05-31", 30),
        ],
    )
    assert to_multiset(tenure.read_tenure_table(area)) == to_multiset(
        [
            (1, day("2015-01-31"), day("2021-05-31"), 260, 1),
            (2, day("2019-01-31"), day("2019-01-31"), 7, 0),
        ]
    )


@pytest.mark.parametrize("crash_after", ["append", "upsert"])
def test_totals_deduplicate_refiled_rows_and_update_past_months(
    area, deliver, crash_after
):
    def start_query(stream_df):
        return employer_totals.start_employer_totals(stream_df, area)

    january = day("2020-01-01")
    null_employer_row = make_payroll_row(2, "2020-01-01", None, employer=None)
    deliver(
        start_query,
        "payroll",
        [make_payroll_row(1, "2020-01-01", 100, "2020-03-02"), null_employer_row],
    )
    assert to_multiset(area.read(employer_totals.TOTALS_TABLE)) == to_multiset(
        [(7600001, january, 1, 100, 1), (None, january, 1, None, 0)]
    )

    on_time_duplicate = make_payroll_row(1, "2020-01-01", 100, "2020-03-01T23:59:59")
    deliver(start_query, "payroll", [on_time_duplicate, null_employer_row], crash_after)
    deliver(
        start_query, "payroll", [make_payroll_row(3, "2020-01-31", -20, "2022-01-01")]
    )
    assert to_multiset(area.read(employer_totals.TOTALS_TABLE)) == to_multiset(
        [(7600001, january, 2, 80, 1), (None, january, 1, None, 0)]
    )


def test_late_row_prunes_ledger_scan_to_its_month_partition(area, deliver, monkeypatch):
    def start_query(stream_df):
        return employer_totals.start_employer_totals(stream_df, area)

    deliver(
        start_query,
        "payroll",
        [make_payroll_row(1, f"2019-{month:02}-28", 10) for month in range(1, 7)],
    )
    plans = []

    def capture_plan(original_write):
        def wrapper(self, name, df, *args):
            plans.append(get_executed_plan(df))
            original_write(self, name, df, *args)

        return wrapper

    for method in ("append", "upsert"):
        monkeypatch.setattr(
            ProjectArea, method, capture_plan(getattr(ProjectArea, method))
        )
    deliver(start_query, "payroll", [make_payroll_row(2, "2019-02-01", 5)])
    partition_filter_pattern = re.compile(
        r"PartitionFilters: \[[^\]]*month_start#\d+ = 2019-02-01"
    )
    assert [len(partition_filter_pattern.findall(plan)) for plan in plans] == [1, 1]
    totals = area.read(employer_totals.TOTALS_TABLE).orderBy("month_start").collect()
    assert [row.total_gross for row in totals] == [10, 15, 10, 10, 10, 10]


def test_first_batch_is_scanned_once_and_ledger_is_listed_once_per_batch(
    shuffling_spark, tmp_path, monkeypatch
):
    area = ProjectArea(shuffling_spark, str(tmp_path / "area"))
    input_dir = tmp_path / "inbox"
    tables_read = []
    original_read = ProjectArea.read
    rows = [
        make_payroll_row(None, "2020-01-31", 5),
        make_payroll_row(None, "2020-01-31", 5),
        make_payroll_row(1, "2020-01-31", None),
    ]
    for n in range(3):
        write_table(
            input_dir / f"{n}.parquet",
            "payroll",
            [*rows, make_payroll_row(10 + n, "2020-02-29", 1)],
        )

    def spy_read(self, name):
        tables_read.append(name)
        return original_read(self, name)

    monkeypatch.setattr(ProjectArea, "read", spy_read)
    payroll_df = read_delivery_stream(
        shuffling_spark, "payroll", str(input_dir), files_per_batch=1
    )
    query = employer_totals.start_employer_totals(payroll_df, area)
    query.awaitTermination()
    assert query.recentProgress[0].numInputRows == 4
    assert tables_read.count(employer_totals.LEDGER_TABLE) == 1 + 3
    assert to_multiset(area.read(employer_totals.TOTALS_TABLE)) == to_multiset(
        [(7600001, day("2020-01-01"), 2, 5, 0), (7600001, day("2020-02-01"), 3, 3, 0)]
    )


@pytest.mark.parametrize("crash_after", ["append", "upsert"])
def test_totals_count_replayed_first_batch_once_and_exclude_null_dates(
    area, deliver, crash_after
):
    def start_query(stream_df):
        return employer_totals.start_employer_totals(stream_df, area)

    rows = [make_payroll_row(1, "2020-01-31", 5), dict(uid=2, employer_id=7600001)] * 2
    deliver(start_query, "payroll", rows, crash_after)
    deliver(start_query, "payroll", [])
    totals_df = area.read(employer_totals.TOTALS_TABLE)
    assert to_multiset(totals_df) == to_multiset(
        [(7600001, day("2020-01-01"), 1, 5, 0)]
    )


def test_agency_signals_keep_source_duplicates_and_add_none_on_restart(
    spark, area, deliver
):
    lookup_df = spark.createDataFrame(
        [("ex navy", "hospital", 1, 1)], SCHEMAS["occupation_lookup"]
    )

    def start_query(stream_df):
        return signals.start_agency_signals(stream_df, lookup_df, area)

    accident_claim = dict(uid=1, dataset="accident", occupation_text="Armed Forces")
    hospital_stay = dict(uid=2, dataset="hospital", occupation_text="EX NAVY")
    deliver(
        start_query,
        "agency_records",
        [accident_claim, dict(uid=3, dataset="visa_decision")],
    )
    deliver(start_query, "agency_records", [accident_claim, hospital_stay])
    signals_df = area.read(signals.AGENCY_TABLE).select("uid", "source")
    assert to_multiset(signals_df) == to_multiset([(1, "ACC"), (1, "ACC"), (2, "HOSP")])


def test_visa_records_match_across_restarts_and_emit_one_signal(spark, area, deliver):
    def start_query(stream_df):
        return signals.start_visa_signals(stream_df, area)

    def make_occupation_row(uid, application_uid):
        base_fields = dict(
            dataset="visa_occupation", scheme_code=0, occupation_code="51551 "
        )
        return dict(base_fields, uid=uid, application_uid=application_uid)

    def make_decision_row(uid, application_uid):
        return dict(dataset="visa_decision", uid=uid, application_uid=application_uid)

    deliver(
        start_query,
        "agency_records",
        [
            make_occupation_row(1, 10),
            make_decision_row(2, 20),
            make_occupation_row(3, None),
        ],
    )
    deliver(
        start_query,
        "agency_records",
        [make_decision_row(1, 10), make_occupation_row(2, 20)],
        "append",
    )
    deliver(
        start_query,
        "agency_records",
        [
            make_occupation_row(1, 11),
            make_decision_row(1, 11),
            make_decision_row(3, None),
        ],
    )
    assert to_multiset(area.read(signals.VISA_TABLE)) == to_multiset(
        [(1, "51551", None), (2, "51551", None)]
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


def test_late_assessment_splits_existing_spell(area, deliver):
    def start_query(stream_df):
        return aged_care.start_aged_care_spells(stream_df, area)

    def make_assessment_row(assessment_date, hearing):
        base_fields = dict(uid=1, dataset="aged_care", assessment_type="HC")
        return dict(base_fields, assessment_date=day(assessment_date), hearing=hearing)

    table = "health_assessments"
    deliver(
        start_query,
        table,
        [make_assessment_row("2015-01-01", 0), make_assessment_row("2020-01-01", 1)],
    )
    deliver(
        start_query,
        table,
        [make_assessment_row("2018-01-01", 0), make_assessment_row("2020-01-01", 3)],
        "upsert",
    )
    deliver(start_query, table, [make_assessment_row("9999-12-31", 0)])
    assert to_multiset(area.read(aged_care.SPELLS_TABLE)) == to_multiset(
        [
            (1, day("2015-01-01"), day("2017-12-31"), 0),
            (1, day("2018-01-01"), day("2019-12-31"), 0),
            (1, day("2020-01-01"), OPEN_END_DATE, 2),
            (1, OPEN_END_DATE, OPEN_END_DATE, 0),
        ]
    )
