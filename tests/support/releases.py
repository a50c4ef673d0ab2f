"""Build test releases from hand-written or randomly generated rows. All values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.plans.disability.scales import AGED_CARE_ITEMS, MEASURES
from cohortkit.sources.schemas import SCHEMAS

Rows = Sequence[Mapping[str, object]]

DEFAULT_LOAD_TIME = datetime(2015, 1, 1, tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def write_table(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to Parquet using the source table's schema.

    Omitted columns are null, except `received_at`, which defaults to `DEFAULT_LOAD_TIME`.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{"received_at": DEFAULT_LOAD_TIME, **r} for r in rows], schema
        ),
        path,
    )


def write_release(release_dir: Path, **tables: Rows) -> str:
    """Write a release and return its path. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        write_table(
            release_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(release_dir)


# Dates on both sides of every rule cutoff, plus the extremes of the supported date range.
BOUNDARY_DATES = [day(text) for text in """
    0001-01-02 1582-10-10 2008-12-31 2009-01-01 2016-03-31 2016-04-01 2016-04-02 2018-03-05
    2018-03-06 2019-12-31 2020-02-29 2020-03-31 2020-04-01 2021-12-31 2022-01-01 9999-12-31
    """.split()]
PAY_DATES = [day(text) for text in """
    2017-12-31 2018-01-01 2018-02-28 2018-03-01 2018-03-31 2018-04-01 2018-12-31 2019-01-01
    2019-02-27 2019-02-28 2019-12-31 2020-01-01 2020-02-29 2020-04-30 2021-04-30 2021-05-01
    """.split()]
LOAD_TIMES = [datetime.fromisoformat(f"{text}+00:00") for text in """
    2018-05-30T23:59:59 2018-05-31T00:00:00 2018-12-31T23:59:59 2019-01-01T00:00:00
    2020-09-30T23:59:59 2020-10-01T00:00:00 2022-01-01T12:00:00
    """.split()]
OCCUPATION_TEXTS = [
    *(
        "ARMED FORCES",
        "armed forces  ",
        " ARMED FORCES",
        "Army cook",
        "ARMY COOK ",
        "army cok",
    ),
    *(
        "amry cook",
        "salvation\narmy",
        'ex "navy", retired',
        "KAIĀWHINA",
        "kaiāwhina",
        "kaiawhina",
    ),
    *(
        "NULL",
        "back\\slash\\",
        "cook\t",
        "cook\r\nbaker",
        "🚢 crew",
        "x",
        "",
        " ",
        None,
    ),
    "long story " * 220 + "army",
]
SURVEYS = [
    "census_2013",
    "census_2018",
    "labour",
    "labour_disability",
    "social",
    "social_2021",
]
OCCUPATION_CODES = [
    "441111",
    "139211 ",
    "111212",
    "1392",
    "4411 ",
    "0111",
    "5155",
    "51551",
    " 4411",
]
ANSWER_CODES = [
    "1",
    "2",
    " 3 ",
    "04",
    "7",
    "11",
    "12 ",
    " 12",
    "13",
    "14",
    "x",
    "2\n",
    "+2",
    "",
    None,
]
COMPLETION_DATE_STRINGS = [
    "05MAR18:00:00:00",
    "29feb20",
    "31Dec99",
    "29FEB19",
    "5MAR18",
    "05XYZ18",
    "",
    None,
]
AMOUNTS = [*map(Decimal, ["5", "5.01", "-20", "0", "1234.56", "9999999999.99"]), None]
BIRTH_YEARS = [
    1931,
    1932,
    1956,
    1957,
    1973,
    1974,
    1994,
    1995,
    2000,
    0,
    9001,
    2**31 - 1,
    None,
]
PERSON_IDS = list(range(-5, 115))


def _build_value_pools() -> dict[str, tuple[int, dict[str, Sequence[object]]]]:
    """Return each table's row count and the candidate values to sample for each column."""
    ids = [*range(60), *[None] * 10]
    low_cardinality_ids = [1, 1, 1, 2, None]
    dates = [*BOUNDARY_DATES, None]
    nullable_uids = [*PERSON_IDS, *[None] * 10]
    labels = [0, 1, 1, 2, None]
    occupation_codes = [*OCCUPATION_CODES, *["999999", None] * 8]
    parties = ("deceased", "party1", "party2")
    return {
        "payroll": (
            500,
            dict(
                uid=PERSON_IDS,
                employer_id=[7600001, 7600001, 1, 2, None],
                period_date=PAY_DATES,
            )
            | dict(gross=AMOUNTS),
        ),
        "benefit_payments": (
            200,
            dict(
                uid=PERSON_IDS,
                tier=[1, 2, 3, 4],
                serv_code=["181 ", "202", "271", "250", "9", None],
            )
            | dict(start_date=dates, end_date=dates, period_nbr=[7, 2**31 - 1, None])
            | dict(daily_gross=AMOUNTS, amount=AMOUNTS),
        ),
        "survey_responses": (
            600,
            dict(
                uid=nullable_uids,
                hlfs_uid=ids,
                response_date=dates,
                occupation_code=occupation_codes,
            )
            | dict(dataset=SURVEYS, age_code=["004 ", "005", "040", "4", None])
            | dict(industry_code=["O760000", "o760000 ", *["A1", None] * 4])
            | dict(
                old_occupation_code=["011", "11", None],
                old_industry_code=["m820", "X", None],
            )
            | dict(
                highest_qual_code=["00", "01", "03 ", "04", "10", "11", "1", "97", None]
            )
            | {f"dif_{measure}": ANSWER_CODES for measure in MEASURES},
        ),
        "agency_records": (
            1200,
            dict(
                uid=PERSON_IDS,
                event_date=dates,
                end_date=dates,
                occupation_code=occupation_codes,
            )
            | dict(
                dataset="accident border hospital visa_occupation visa_decision Border".split()
            )
            | dict(
                occupation_text=OCCUPATION_TEXTS,
                scheme_code=[0, 1, 1, 2, None],
                application_uid=low_cardinality_ids,
            )
            | dict(voyage_id=[*range(25), None]),
        ),
        "life_events": (
            120,
            dict(
                registration_id=range(50),
                dataset="birth death marriage civil_union x".split(),
            )
            | dict(event_date=dates, event_year=[0, 1, 1900, 2020, 9999, 10000, None])
            | dict(event_month=[0, 2, 2, 12, 13, None])
            | {f"{party}_uid": nullable_uids for party in parties}
            | {f"{party}_text": OCCUPATION_TEXTS for party in parties},
        ),
        "occupation_lookup": (
            36,
            dict(
                occ_text_raw=OCCUPATION_TEXTS,
                dataset=["registry", "hospital", "hospital", "other/set"],
            )
            | dict(service_related=labels, ex_service=[*labels, -1]),
        ),
        "health_assessments": (
            600,
            dict(
                uid=nullable_uids,
                dataset=["aged_care", "needs_assessment", "support_need"],
            )
            | dict(
                moh_uid=ids,
                assessment_id=low_cardinality_ids,
                client_uid=low_cardinality_ids,
                completed_text=COMPLETION_DATE_STRINGS,
            )
            | dict(
                need_code=[1001, 1004, 1111, 1299, 1402, 1803, 1, None],
                assessment_date=dates,
            )
            | dict(assessment_type=["HC", "HC", "", "CA", "ca ", " CA", None])
            | {
                item: [*range(-1, 10), 0, 0, 1, *[None] * 40]
                for items in AGED_CARE_ITEMS.values()
                for item in items
            },
        ),
        "education_records": (
            400,
            dict(
                uid=PERSON_IDS,
                dataset=["school", "tertiary", "leaver", "industry", "other"],
            )
            | dict(
                provider_code=[
                    "0012",
                    " 12 ",
                    "7",
                    "12.5",
                    "1234567890",
                    "-7",
                    "N/A",
                    None,
                ]
            )
            | dict(
                award_year=[0, 1, 2012, 2019, 2020, 2021, 9999, 10000, None],
                end_date=dates,
            )
            | dict(
                level_code=[0, 1, 3, 4, 6, 7, 10, 11, None],
                year_level=[11, 12, 13, 16, 17],
            )
            | dict(attain_code=[4, 13, 40, 43, 55, None])
            | dict(eligibility=["DOMESTIC", "Domestic ", "FEE PAYING", None])
            | {f"awarded_{level}": [2, -1, 0, 0, 0, None] for level in range(1, 9)},
        ),
        "service_roll": (45, dict(moh_uid=ids, msd_uid=ids, swn_nbr=ids)),
        "id_crosswalk": (
            70,
            dict(
                uid=PERSON_IDS[:12],
                dataset=["concordance", "concordance", "swn", "other"],
            )
            | dict(moh_uid=ids, msd_uid=ids, hlfs_uid=ids, swn_nbr=ids),
        ),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict[str, object]]]:
    """Generate small tables with boundary values, nulls, duplicates, shared IDs and hot keys."""
    rng = random.Random(seed)
    tables = {}
    for table_name, (n_rows, pools) in _build_value_pools().items():
        pools = {**pools, "received_at": LOAD_TIMES}
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(n_rows)
        ]
        skewed_column = next(iter(pools))
        for row in rng.sample(rows, n_rows // 3):
            row[skewed_column] = pools[skewed_column][3]
        tables[table_name] = rows + rng.choices(rows, k=n_rows // 8)

    # Add people with mostly consistent IDs so that some links are accepted.
    for uid in rng.sample(PERSON_IDS, 60):
        ids = dict.fromkeys(["moh_uid", "msd_uid", "swn_nbr"], 1000 + uid)
        for dataset in rng.choices(["concordance", "swn"], k=3):
            linked_uid = rng.choice([uid] * 8 + [uid + 1])
            tables["id_crosswalk"].append(
                {"uid": linked_uid, "dataset": dataset, **ids}
            )
        for _ in range(rng.choice([1, 1, 2])):
            roll_row = {
                name: rng.choice([v] * 6 + [v + 1, None]) for name, v in ids.items()
            }
            tables["service_roll"].append(roll_row)

    def random_spell() -> dict[str, date | None]:
        return dict(
            start_date=rng.choice([*BOUNDARY_DATES, None]),
            end_date=rng.choice([*BOUNDARY_DATES[8:], None]),
        )

    tables["person_details"] = [
        {
            "uid": uid,
            "spine_ind": rng.choice([0, 1, None]),
            "birth_year": rng.choice(BIRTH_YEARS),
            "sex_code": rng.choice([1, 2, 3, None]),
            **{f"ethnicity_{n}": rng.choice([0, 1, None]) for n in range(1, 7)},
            "resident_spells": rng.choice(
                [
                    None,
                    [],
                    [None, random_spell()],
                    *[[random_spell(), random_spell()]] * 5,
                ]
            ),
        }
        for uid in rng.sample(PERSON_IDS, 105)
    ]
    quarters = [
        day(text) for text in ("2018-01-01", "2020-01-01", "2020-02-15", "2021-10-01")
    ]
    tables["person_quarters"] = [
        {"uid": uid, "quarter_start": quarter, "region_code": rng.choice(["01", None])}
        for uid in PERSON_IDS
        for quarter in rng.sample(quarters, 3)
    ]
    return tables
