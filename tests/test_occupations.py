"""Tests for free-text occupations. The texts are synthetic and deliberately misspelled or malformed."""

import csv
import random
from pathlib import Path

import pytest

from cohortkit import Release
from cohortkit.operators.similarity import join_within_two_edits
from cohortkit.plans.occupations import jobs, queries, sql
from cohortkit.plans.service.queries import service_cohort_build
from cohortkit.sources.spreadsheets import read_spreadsheets, write_spreadsheets
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.releases import OCCUPATION_TEXTS


def edit_distance(a, b):
    costs = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def add_typos(text, rng, letters):
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *letters]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("letters", ["ab", "aā🚢 \n"])
def test_similarity_join_finds_exactly_the_pairs_within_two_edits(spark, letters):
    rng = random.Random(3)
    known_texts = sorted(
        {"".join(rng.choices(letters, k=n)) for n in [*range(16)] * 4 + [40, 61]}
    )
    texts = {add_typos(text, rng, letters) for text in known_texts * 25}
    matches_df = join_within_two_edits(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        spark.createDataFrame([(text,) for text in known_texts], "known_text string"),
        on=[],
    )
    pairs = (
        (a, b, edit_distance(a, b))
        for a in texts
        for b in known_texts
        if abs(len(a) - len(b)) < 3
    )
    assert set(to_multiset(matches_df)) == {pair for pair in pairs if pair[2] <= 2}


def test_near_match_picks_closest_text_in_dataset_and_breaks_ties_alphabetically(
    spark, release_of
):
    long_prefix = "sailed the seven seas " * 120
    lookup_rows = [
        ("hospital", "COOK", 0),
        ("hospital", "cook ", 1),
        ("hospital", "cork", 0),
        ("hospital", "coke", None),
        ("registry", "cog", 1),
        ("hospital", f"{long_prefix}navy", 1),
    ]
    release_dir = release_of(
        occupation_lookup=[
            dict(dataset=d, occ_text_raw=t, service_related=s)
            for d, t, s in lookup_rows
        ],
        agency_records=[
            dict(dataset="hospital", uid=1, occupation_text=text)
            for text in [
                "Cok",
                "ocok",
                "cook",
                "baker",
                f"{long_prefix}nvay",
                f"{long_prefix}army",
            ]
        ],
    )
    assert to_multiset(
        queries.occupation_text_near_matches(spark, release_dir).drop("dataset")
    ) == to_multiset(
        [
            ("cok", "cook", 1, 1),
            ("ocok", "cook", 2, 1),
            (f"{long_prefix}nvay", f"{long_prefix}navy", 2, 1),
        ]
    )


def test_spreadsheet_round_trip_preserves_text(spark, tmp_path):
    texts = [
        *filter(None, OCCUPATION_TEXTS),
        '"',
        '\\"',
        "#1",
        "a\rb",
        "\n",
        "\ufeffa",
        "a\x00b",
        "text",
    ]
    rows = [
        (text, dataset)
        for text in texts
        for dataset in ("hospital", "007", "a/b=c", "")
    ]
    sheets_dir = str(tmp_path / "sheets")
    write_spreadsheets(
        spark.createDataFrame(rows, "text string, dataset string"), sheets_dir
    )
    assert to_multiset(
        read_spreadsheets(spark, sheets_dir, "text string")
    ) == to_multiset(rows)


def write_spreadsheet(sheets_dir: Path, content: str) -> str:
    (sheets_dir / "dataset=hospital").mkdir(parents=True)
    (sheets_dir / "dataset=hospital" / "coded.csv").write_bytes(content.encode())
    return str(sheets_dir)


def read_rejected_rows(area):
    (export_dir,) = Path(area.root, jobs.REJECTED_EXPORT).iterdir()
    schema = ", ".join(f"{name} string" for name in (*jobs.CODING_COLUMNS, "reason"))
    return read_spreadsheets(area.spark, str(export_dir), schema)


def test_import_merges_duplicates_and_quarantines_invalid_rows(spark, tmp_path, area):
    valid_lines = [
        "occ_text_raw,service_related,ex_service",
        "Cook,0,",
        "COOK ,1,1",
        '"a,\nb",1,0',
    ]
    invalid_lines = ["  ,1,1", "baker,yes,", "diver,2,", "pilot,,"]
    sheets_dir = write_spreadsheet(
        tmp_path / "sheets", "\r\n".join([*valid_lines, *invalid_lines])
    )
    lookup_df = jobs.import_lookup(sheets_dir, area).drop("dataset")
    assert to_multiset(lookup_df) == to_multiset(
        [("cook", 2, 1, 1, 1), ("a,\nb", 1, 1, 0, 0)]
    )

    label_error = "service_related is not 0 or 1"
    assert to_multiset(
        read_rejected_rows(area).select("service_related", "reason")
    ) == to_multiset(
        [
            ("1", "no text"),
            ("yes", label_error),
            ("2", label_error),
            (None, label_error),
        ]
    )


def test_imported_and_rejected_counts_sum_to_input_count(
    spark, awkward_dir, tmp_path, area
):
    coded_df = Release(spark, awkward_dir)["occupation_lookup"]
    coded_df = coded_df.union(
        spark.createDataFrame([(None, "hospital", None, None)], coded_df.schema)
    )
    write_spreadsheets(coded_df, str(tmp_path / "sheets"))
    lookup_df = jobs.import_lookup(str(tmp_path / "sheets"), area)
    n_imported = sum(row.n_rows for row in lookup_df.collect())
    assert n_imported + read_rejected_rows(area).count() == coded_df.count()


def test_import_fails_on_swapped_columns(tmp_path, area):
    sheets_dir = write_spreadsheet(
        tmp_path / "sheets", "occ_text_raw,ex_service,service_related\ncook,0,1"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        jobs.import_lookup(sheets_dir, area)
    assert not area.has(jobs.LOOKUP_TABLE)


def test_exported_worklist_matches_reference_sql(spark, awkward_dir, area):
    worklist_df = jobs.export_worklist(Release(spark, awkward_dir), area)
    (export_dir,) = Path(area.root, jobs.WORKLIST_EXPORT).iterdir()
    sheets_df = read_spreadsheets(spark, str(export_dir), jobs.SPREADSHEET_SCHEMA)
    exported_df = sheets_df.withColumnRenamed("occ_text_raw", "text_key")
    assert_matches_sql(
        exported_df.select(worklist_df.columns),
        awkward_dir,
        sql.OCCUPATION_TEXT_WORKLIST,
    )


def test_worklist_labels_propagate_to_cohort(spark, release_of, tmp_path, area):
    hospital_texts = [
        (1, 'Ex "Navy", cook'),
        (2, "soldier"),
        (3, "baker"),
        (4, 'ex "navy", cook '),
    ]
    release_dir = release_of(
        agency_records=[
            *(
                dict(dataset="hospital", uid=uid, occupation_text=text)
                for uid, text in hospital_texts
            ),
            dict(dataset="border", uid=4, occupation_code="4411"),
        ],
        life_events=[
            dict(dataset="birth", party1_uid=5, party1_text='ex "navy", cook')
        ],
        occupation_lookup=[
            dict(dataset="hospital", occ_text_raw="Soldier", service_related=1)
        ],
    )
    queries.occupation_text_worklist(spark, release_dir, area.root)
    (export_path,) = Path(area.root, jobs.WORKLIST_EXPORT).glob(
        "*/dataset=hospital/*.csv"
    )
    header, *rows = csv.reader(export_path.read_text().splitlines())
    labelled_dir = tmp_path / "returned" / "dataset=hospital"
    labelled_dir.mkdir(parents=True)
    with (labelled_dir / "coded.csv").open("w", newline="") as csv_file:
        labelled_rows = (
            [text, "1" * ("navy" in text), *rest] for text, _, *rest in rows
        )
        csv.writer(csv_file).writerows([header, *labelled_rows])

    for _ in range(2):
        effects_df = queries.apply_hand_coding(
            spark, release_dir, str(labelled_dir.parent), area.root
        )
        assert to_multiset(
            effects_df.select("uid", "occ_hospital", "coding_effect")
        ) == to_multiset([(1, 1, "added"), (2, 1, "unchanged"), (4, 1, "changed")])
    assert to_multiset(
        service_cohort_build(spark, release_dir, area.root).select("uid")
    ) == to_multiset([[1], [2], [4]])
    uncoded_df = queries.occupation_text_worklist(spark, release_dir, area.root)
    assert to_multiset(uncoded_df.select("dataset", "text_key")) == to_multiset(
        [("hospital", "baker"), ("registry", 'ex "navy", cook')]
    )
