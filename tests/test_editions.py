"""Test that differencing report editions discloses no small changes. All data is synthetic."""

import csv
import random
from itertools import combinations
from pathlib import Path

import pytest

from cohortkit.plans.outcomes import editions, queries, sql
from cohortkit.plans.outcomes.confidentiality import RELEASED_EXPORT
from tests.support.compare import assert_matches_sql
from tests.support.rows import make_resident_row, served

MIN_PEOPLE = 6
COUNTS_SCHEMA = (
    "report string, section string, col1 string, val1 string, n long, n_providers long, "
    "cell_key long"
)


def export_test_edition(spark, area, counts, key_salt=0):
    """Export an edition and return its cells keyed by ``val1``.

    Changing ``key_salt`` changes the cell keys, simulating a different set of people.
    """
    rows = [
        ("report", "1", "table", name, n, None, 1000 * key_salt + n)
        for name, n in counts.items()
    ]
    edition_df = editions.export_edition(
        spark.createDataFrame(rows, COUNTS_SCHEMA), area, MIN_PEOPLE
    )
    return {row.val1: row for row in edition_df.collect()}


def read_released_rows(area, edition):
    files = Path(area.root, RELEASED_EXPORT, f"table_version={edition}").glob("*.csv")
    return [
        row
        for file in sorted(files)
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_first_edition_counts_match_reference_sql(
    shuffling_spark, awkward_dir, tmp_path
):
    edition_df = queries.revised_output_release(
        shuffling_spark, awkward_dir, str(tmp_path), seed=5
    )
    counts_df = edition_df.drop("revision", "n_stated", "n_released")
    assert_matches_sql(counts_df, awkward_dir, sql.REPORT_CELLS)
    assert {cell.revision for cell in edition_df.collect()} == {"first", None}


def test_revision_history_of_cell_with_null_label(spark, area):
    history = [
        export_test_edition(spark, area, {None: n}, key_salt)[None]
        for key_salt, n in enumerate([20, 25, 26, 23])
    ]
    history.append(export_test_edition(spark, area, {None: 5})[None])
    assert [(cell.revision, cell.n_stated) for cell in history] == [
        ("first", 20),
        ("held", 20),
        ("revised", 26),
        ("held", 20),
        (None, None),
    ]
    assert history[0].n_released == history[1].n_released == history[3].n_released
    assert (history[4].suppression, history[4].n_released) == ("few people", None)
    assert (
        export_test_edition(spark, area, {}) == {}
        and area.read(editions.LEDGER_TABLE).count() == 2
    )


def test_stated_counts_are_equal_or_differ_by_at_least_min_people(spark, area):
    rng, history = random.Random(3), []
    counts = {str(idx): rng.randrange(1, 40) for idx in range(300)}
    for key_salt in range(5):
        history.append(export_test_edition(spark, area, counts, key_salt))
        counts = {name: max(1, n + rng.randint(-7, 7)) for name, n in counts.items()}
    revisions = {cell.revision for cell in history[-1].values()}
    assert revisions == {"first", "repeated", "held", "revised", None}
    for name in counts:
        unsuppressed = [
            edition[name] for edition in history if edition[name].suppression is None
        ]
        assert all(abs(cell.n - cell.n_stated) < MIN_PEOPLE for cell in unsuppressed)
        assert all(abs(cell.n_released - cell.n_stated) <= 2 for cell in unsuppressed)
        for earlier, later in combinations(unsuppressed, 2):
            if abs(earlier.n_stated - later.n_stated) < MIN_PEOPLE:
                assert (earlier.n_stated, earlier.n_released) == (
                    later.n_stated,
                    later.n_released,
                )


def test_ledger_records_count_even_if_export_fails(spark, area, monkeypatch):
    def failing_write(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(editions, "write_csv", failing_write)
        export_test_edition(spark, area, {"a": 20})
    assert export_test_edition(spark, area, {"a": 21})["a"].n_stated == 20


def test_moving_one_person_between_unsuppressed_cells_leaves_export_unchanged(
    spark, release_of, area
):
    def export(n_older):
        people = [
            make_resident_row(uid, 1950 if uid < n_older else 1960) for uid in range(30)
        ]
        release_dir = release_of(
            person_details=people, payroll=list(map(served, range(30)))
        )
        return queries.revised_output_release(spark, release_dir, area.root, seed=5)

    export(n_older=15)
    held_df = (
        export(n_older=16).filter("revision = 'held'").select("col1", "n", "n_stated")
    )
    assert set(held_df.collect()) == {("Age", 16, 15), ("Age", 14, 15)}
    assert read_released_rows(area, 1) == read_released_rows(area, 2)
    assert list(read_released_rows(area, 2)[0])[4:] == ["suppression", "n_released"]
