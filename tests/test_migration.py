"""Releases of another structure, and reports on imported hand-coding. All rows are made up."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from cohortkit import ProjectArea, Release, cli
from cohortkit.plans.outcomes.queries import cohort_mortality_comparison
from cohortkit.plans.refresh import migration, queries, reports
from cohortkit.plans.service import jobs
from cohortkit.plans.service.queries import cohort_demographic_tables
from cohortkit.plans.service.rules import DEFAULT_RULES
from cohortkit.sources.mapping import TableMapping, read_mapping
from cohortkit.sources.project import with_imported_lookup
from cohortkit.sources.release import ReleaseError
from tests.support.compare import to_multiset
from tests.support.releases import day
from tests.support.rows import make_payroll_row, make_resident_row, served

MAPPING_TOML = """
[payroll]
renamed = { uid = "person.id" }
lost = ["received_at"]
parts = { payroll = {}, defence_pay = { employer_id = 7600001 } }
"""
PAYROLL_DATA = {
    "person.id": [1.0, 2.0, 3.5, 4.0, 5.0, 6.0],
    "employer_id": ["7600001", None, "5", "unknown", " 5.0", "1e-30"],
    "period_date": ["2015-01-31"] * 3 + ["2015-01-31 12:00"] + ["2015-01-31"] * 2,
    "gross": ["100.5", "7", "7", "7.001", "99999999999", "7"],
    "note": ["ignored"] * 6,
}
DEFENCE_PAY_DATA = {
    "person.id": [9],
    "period_date": [day("2016-01-31")],
    "gross": [Decimal("20.0000")],
}


@pytest.fixture
def delivered(release_of):
    folder = release_of()
    pq.write_table(pa.table(PAYROLL_DATA), Path(folder, "payroll.parquet"))
    pq.write_table(pa.table(DEFENCE_PAY_DATA), Path(folder, "defence_pay.parquet"))
    return folder


def test_values_convert_exactly_or_their_rows_are_rejected(
    spark, delivered, area, tmp_path
):
    (tmp_path / "mapping.toml").write_text(MAPPING_TOML)
    options = ["--release-dir", delivered, "--mapping", str(tmp_path / "mapping.toml")]
    cli.main(["migrate_release", *options, "--output-dir", area.root], spark)
    restored = migration.get_restored_area(area).read("payroll")
    assert restored.dtypes == Release(spark, delivered)["payroll"].dtypes
    assert to_multiset(restored) == to_multiset(
        [
            (1, 7600001, day("2015-01-31"), Decimal("100.50"), None),
            (2, None, day("2015-01-31"), 7, None),
            (9, 7600001, day("2016-01-31"), 20, None),
        ]
    )
    rejected = spark.read.parquet(f"{area.root}/{migration.QUARANTINE_TABLE}/payroll")
    assert to_multiset(
        rejected.select("column_name", "value", "reason")
    ) == to_multiset(
        [
            ("uid", "3.5", "would change as bigint"),
            ("employer_id", "unknown", "cannot be read as bigint"),
            ("period_date", "2015-01-31 12:00", "would change as date"),
            ("gross", "7.001", "would change as decimal(12,2)"),
            ("gross", "99999999999", "cannot be read as decimal(12,2)"),
            ("employer_id", "1e-30", "would change as bigint"),
        ]
    )
    profile = queries.show_migration_profile(spark, area.root)
    assert profile.inputFiles() == []
    assert to_multiset(
        profile.filter("table_name = 'payroll'").drop("table_name")
    ) == to_multiset(
        [
            ("uid", 3, 0, 1, 12),
            ("employer_id", 3, 1, 2, 15200002),
            ("period_date", 3, 0, 1, None),
            ("gross", 3, 0, 2, Decimal("127.50")),
            ("received_at", 3, 3, 0, None),
        ]
    )
    assert ("cohort_population", "uid", 2, 0, 0, 10) in to_multiset(profile)
    assert ("life_events", "event_year", 0, 0, 0, None) in to_multiset(profile)


def restore_payroll(spark, folder, area, **columns):
    """Deliver payroll with only these columns; return it as restored, and its rejected rows."""
    pq.write_table(pa.table(columns), Path(folder, "payroll.parquet"))
    lost = {"uid", "employer_id", "period_date", "gross", "received_at"} - set(columns)
    mapping = {"payroll": TableMapping(lost=lost)}
    release = migration.restore_tables(
        Release(spark, str(folder)), mapping, area, ["payroll"]
    )
    rejected = spark.read.parquet(f"{area.root}/{migration.QUARANTINE_TABLE}/payroll")
    return release["payroll"].select(*columns), rejected


@pytest.mark.parametrize("uids", [["1", "1", None], []])
def test_a_retyped_table_without_faults_is_read_once(
    spark, area, tmp_path, times_read, uids
):
    restored, rejected = restore_payroll(
        spark, tmp_path, area, uid=pa.array(uids, pa.string())
    )
    assert times_read("payroll.parquet") == 1
    assert to_multiset(restored) == to_multiset([(uid and int(uid),) for uid in uids])
    assert rejected.isEmpty() and rejected.columns[:4] == [
        "column_name",
        "value",
        "reason",
        "uid",
    ]
    assert migration.get_restored_area(area).basis("payroll") == {
        "n_rejected": {"uid": 0}
    }


def test_plain_and_odd_spellings_of_integers_follow_one_rule(spark, area, tmp_path):
    sound = {
        "007": 7,
        "-0": 0,
        "+7": 7,
        "7\n": 7,
        "7e2": 700,
        str(2**63 - 1): 2**63 - 1,
    }
    sound |= {"-" + "9" * 18: 1 - 10**18, None: None}
    unreadable = ["", "-", "7\x7f", str(2**63)]
    texts = [*sound, *unreadable, "7.5", "7.5"]
    restored, rejected = restore_payroll(spark, tmp_path, area, uid=texts)
    assert to_multiset(restored) == to_multiset([(uid,) for uid in sound.values()])
    assert to_multiset(rejected.select("value", "reason", "uid")) == to_multiset(
        [(text, "cannot be read as bigint", None) for text in unreadable]
        + [("7.5", "would change as bigint", 7)] * 2
    )


def test_a_table_is_not_restored_without_its_rejected_rows(spark, area, tmp_path):
    Path(area.root).mkdir()
    Path(area.root, migration.QUARANTINE_TABLE).write_text(
        "a file in the way of the folder"
    )
    with pytest.raises(Py4JJavaError):
        restore_payroll(spark, tmp_path, area, uid=["1", "unknown"])
    assert not migration.get_restored_area(area).has("payroll")


def test_an_incomplete_mapping_stops_the_job_before_it_writes(spark, delivered, area):
    pq.write_table(
        pa.table({"occ_text_raw": ["x"], "dataset": ["x"], "service_related": [[1]]}),
        Path(delivered, "occupation_lookup.parquet"),
    )
    mapping = read_mapping("""
        wages = {}
        occupation_lookup = { lost = ["ex_service"] }
        life_events = { lost = ["colour"], parts = { missing = {} } }
    """)
    with pytest.raises(ReleaseError) as error:
        queries.migrate_release(spark, delivered, mapping, area.root)
    error.match("payroll.uid is neither found, mapped nor lost")
    error.match("table wages is mapped but not declared")
    error.match("life_events.colour is mapped but not declared")
    error.match("table missing cannot be used")
    error.match("table occupation_lookup cannot be used")
    assert not Path(area.root).exists()


def test_reports_follow_imported_coding_and_stay_while_current(
    spark, release_of, area, tmp_path
):
    def wedding(uid, occupation):
        registration = dict(dataset="marriage", event_date=day("2014-05-01"))
        return dict(registration, party1_uid=uid, party1_text=occupation)

    release = release_of(
        person_details=[
            make_resident_row(1, 1960),
            make_resident_row(2, 1970),
            make_resident_row(3, 1970),
        ],
        life_events=[wedding(1, "soldier"), wedding(2, "sapper")],
        occupation_lookup=[
            dict(dataset="registry", occ_text_raw="soldier", service_related=1)
        ],
        service_roll=[dict(moh_uid=2)],
        id_crosswalk=[dict(uid=2, dataset="concordance", moh_uid=2)],
    )
    sheet = tmp_path / "sheets" / "dataset=registry" / "coded.csv"
    sheet.parent.mkdir(parents=True)
    sheet.write_text("occ_text_raw,service_related,ex_service\nSapper,1,\n")

    impact = queries.show_coding_impact(
        spark, release, str(tmp_path / "sheets"), area.root
    )
    moves = {row[:4]: row[4:] for row in impact.collect()}
    assert moves["cohort_demographic_tables", "2021", "Sex", "1"] == (1, 2)
    assert moves["cohort_demographic_tables", "2021", "Age", "51"] == (None, 1)
    assert moves["roll_summary_report", "1", "Source", None] == (1, None)
    assert moves["cohort_mortality_comparison", "2014", "other", "n_people"] == (3, 3)
    assert moves["cohort_mortality_comparison", "2015", "former", "n_people"] == (1, 2)
    assert moves["weighted_outcome_comparison", "2021", "age", "former_mean"] == (
        61,
        56,
    )

    files = set(Path(area.root).rglob("*"))
    stored = reports.materialize_reports(Release(spark, release), area, DEFAULT_RULES)
    assert set(Path(area.root).rglob("*")) == files
    for query in (cohort_demographic_tables, cohort_mortality_comparison):
        assert to_multiset(query(spark, release, output_dir=area.root)) == to_multiset(
            stored[query.__name__]
        )


def test_new_coding_rereads_only_the_texts_and_equals_a_fresh_build(
    spark, release_of, area, tmp_path, times_read
):
    def stay(uid, text, code=None):
        coded = dict(
            occupation_text=text, occupation_code=code, event_date=day("2014-05-01")
        )
        return dict(coded, uid=uid, dataset="hospital")

    stays = [
        stay(1, "major"),
        stay(2, "sapper"),
        stay(2, "sapper"),
        stay(None, "sapper"),
    ]
    stays += [stay(3, None), stay(6, None, DEFAULT_RULES.occupations[0])]
    claim = dict(uid=7, dataset="accident", occupation_text="Armed Forces")
    earners = {1: 1000, 2: 2000, 3: 3000, 4: 4000, 5: 5000, None: 6000}
    release = release_of(
        person_details=[make_resident_row(uid, 1960) for uid in (1, 2, 3, 3, 4, None)]
        + [make_resident_row(5, None)],
        agency_records=[*stays, claim, claim],
        life_events=[dict(dataset="death", deceased_uid=8, deceased_text="major")],
        payroll=[
            served(4),
            served(4),
            *(make_payroll_row(uid, "2021-01-31", x) for uid, x in earners.items()),
        ],
        occupation_lookup=[
            dict(dataset=dataset, occ_text_raw="major", service_related=1)
            for dataset in ("hospital", "registry")
        ],
    )
    for dataset in ("hospital", "registry"):
        sheet = tmp_path / "sheets" / f"dataset={dataset}" / "coded.csv"
        sheet.parent.mkdir(parents=True)
        sheet.write_text(
            "occ_text_raw,service_related,ex_service\nSapper,1,\nMajor,0,\n"
        )

    impact = queries.show_coding_impact(
        spark, release, str(tmp_path / "sheets"), area.root
    )
    moves = {row[:4]: row[4:] for row in impact.collect()}
    assert moves["weighted_outcome_comparison", "2021", "earnings", "former_mean"] == (
        2500,
        3000,
    )
    assert moves[
        "weighted_outcome_comparison", "2021", "earnings", "other_mean"
    ] == pytest.approx((8000 / 3, 7000 / 3))
    # Once for the evidence of service, and once for earnings.
    assert times_read("payroll.parquet") == 2
    assert times_read("education_records.parquet") == 1

    fresh = ProjectArea(spark, str(tmp_path / "fresh"))
    jobs.build_cohort(with_imported_lookup(Release(spark, release), area), fresh)
    for table in (*jobs.TABLES, jobs.DIGESTS_TABLE):
        assert to_multiset(area.read(table)) == to_multiset(fresh.read(table))
    mortality = cohort_mortality_comparison(spark, release, output_dir=area.root)
    assert to_multiset(area.read(reports.MORTALITY_REPORT.table)) == to_multiset(
        mortality
    )
