"""Test secondary suppression against a brute-force disclosure attack on synthetic tables."""

import csv
import random
from collections import defaultdict
from functools import reduce
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cohortkit.plans.outcomes import confidentiality, disclosure, queries
from cohortkit.plans.outcomes.confidentiality import (
    CELL_COLUMNS,
    REPORT_WITH_KNOWN_TOTALS,
    export_with_secondary_suppression,
)
from tests.support.compare import to_multiset

CELLS_SCHEMA = f"{', '.join(f'{x} string' for x in CELL_COLUMNS)}, n long, n_providers long, cell_key long"
STATUS = "identified and former_1_year_2021"
EQUIVALENT_CELLS = {
    ("roll_summary_report", "1", STATUS, "0-0"),
    ("roll_summary_report", "1", "Source", None),
}
MIN_PEOPLE = 6


def infer_hidden_cell_bounds(cells, hidden):
    """Return the min and max feasible count of each hidden cell in a family of linked tables.

    Sets of reachable sums are represented as integer bitsets.
    """
    limit = 2 * sum(cell["n"] for cell in cells) + 50
    all_sums = (1 << limit + 1) - 1

    def candidate_counts(idx):
        if idx not in hidden:
            return range(cells[idx]["n"], cells[idx]["n"] + 1)
        below_threshold = cells[idx]["suppression"] == "few people"
        return range(1, MIN_PEOPLE) if below_threshold else range(MIN_PEOPLE, limit + 1)

    def add_cell(sums, idx):
        if len(candidate_counts(idx)) > MIN_PEOPLE:
            return -((sums & -sums) << MIN_PEOPLE) & all_sums
        return (
            reduce(int.__or__, (sums << count for count in candidate_counts(idx)))
            & all_sums
        )

    shared_cells = [
        idx
        for idx, cell in enumerate(cells)
        if tuple(cell[x] for x in CELL_COLUMNS) in EQUIVALENT_CELLS
    ]
    tables = defaultdict(list)
    for idx, cell in enumerate(cells):
        tables[cell["col1"]] += [idx] * (idx not in shared_cells)
    tables_with_shared_cell = {cells[idx]["col1"] for idx in shared_cells}
    sums = {name: reduce(add_cell, members, 1) for name, members in tables.items()}
    is_total_known = cells[0]["report"] == REPORT_WITH_KNOWN_TOTALS
    totals = 1 << sum(cell["n"] for cell in cells) if is_total_known else all_sums
    feasible_counts = defaultdict(list)
    residual_sums = defaultdict(int)
    for shared_count in (
        set.intersection(*(set(candidate_counts(idx)) for idx in shared_cells))
        if shared_cells
        else [0]
    ):
        shifts = {
            name: shared_count * (name in tables_with_shared_cell) for name in tables
        }
        if feasible_totals := reduce(
            int.__and__, (sums[x] << shifts[x] for x in tables), totals
        ):
            for idx in shared_cells:
                feasible_counts[idx].append(shared_count)
            for name in tables:
                residual_sums[name] |= feasible_totals >> shifts[name]
    for name, members in tables.items():
        for idx in hidden.intersection(members):
            other_sums = reduce(add_cell, set(members) - {idx}, 1)
            feasible_counts[idx] = [
                count
                for count in candidate_counts(idx)
                if other_sums << count & residual_sums[name]
            ]
    upper_bounds = {
        idx: max(feasible_counts[idx])
        for idx in hidden
        if max(feasible_counts[idx]) < limit // 2
    }
    return {idx: (min(feasible_counts[idx]), upper_bounds.get(idx)) for idx in hidden}


def assert_suppression_safe_and_minimal(rows):
    families = defaultdict(list)
    for cell in rows:
        standalone_table = (
            cell["col1"] if cell["report"] == REPORT_WITH_KNOWN_TOTALS else None
        )
        families[cell["report"], cell["section"], standalone_table].append(cell)
    for cells in families.values():
        primary = {idx for idx, cell in enumerate(cells) if cell["suppression"]}
        hidden = primary | {idx for idx, cell in enumerate(cells) if cell["secondary"]}

        def find_disclosed_cells(pattern):
            return primary & {
                idx
                for idx, (low, high) in infer_hidden_cell_bounds(cells, pattern).items()
                if low == high
            }

        bounds = infer_hidden_cell_bounds(cells, hidden)
        for idx, cell in enumerate(cells):
            assert (cell["n_low"], cell["n_high"]) == bounds.get(idx, (None, None))
            assert (cell["n_released"] is None) == (idx in hidden)
            assert idx in hidden or abs(cell["n_released"] - cell["n"]) <= 2
        unprotectable = find_disclosed_cells(set(range(len(cells))))
        assert find_disclosed_cells(hidden) == unprotectable
        assert all(
            find_disclosed_cells(hidden - {idx}) > unprotectable
            for idx in hidden - primary
        )


def generate_random_cells(seed):
    rng, cells = random.Random(seed), []

    def add_table(report, section, name, total):
        cut_points = {
            0,
            total,
            *(rng.randint(0, total) for _ in range(rng.randint(0, 4))),
        }
        for idx, (start, end) in enumerate(pairwise(sorted(cut_points))):
            cells.append((report, section, name, str(idx), end - start))

    for section in map(str, range(60)):
        total = rng.randint(1, 45)
        add_table(REPORT_WITH_KNOWN_TOTALS, section, "former", total)
        for name in range(rng.randint(1, 3)):
            add_table("cohort_demographic_tables", section, str(name), total)
    total = rng.randint(2, 40)
    shared_count = min(rng.choice([1, 2, 5, rng.randint(1, total), total]), total)
    add_table("roll_summary_report", "1", "Sex", total)
    for shared_cell in sorted(EQUIVALENT_CELLS, key=str):
        cells.append((*shared_cell, shared_count))
        add_table(*shared_cell[:3], total - shared_count)
    return [
        (*cell, rng.choice([1, 2, 2, 2, None]), rng.getrandbits(60)) for cell in cells
    ]


def read_export(area, name):
    files = Path(area.root, name).glob("*/*.csv")
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_secondary_suppression_worked_example(spark, area):
    counts = {"none": 40, "1-3": 7, "4-6": 6, "7-10": 1, "overseas": 1}
    cells = [
        (REPORT_WITH_KNOWN_TOTALS, "q", "former", band, n, 2, 0)
        for band, n in counts.items()
    ]
    cells.append((REPORT_WITH_KNOWN_TOTALS, "q", "other", "none", 3, 2, 0))
    result_df = export_with_secondary_suppression(
        spark.createDataFrame(cells, CELLS_SCHEMA), area, MIN_PEOPLE
    )
    # Suppressing the 6 instead of the 7 would disclose all three cells: only 6 + 1 + 1 sums to 8.
    assert to_multiset(
        result_df.drop("report", "section", "suppression", "n_released")
    ) == to_multiset(
        [
            ("former", "none", 0, None, None),
            ("former", "1-3", 1, 6, 7),
            ("former", "4-6", 0, None, None),
            ("former", "7-10", 0, 1, 2),
            ("former", "overseas", 0, 1, 2),
            ("other", "none", 0, 3, 3),
        ]
    )
    checker_rows = read_export(area, confidentiality.CHECKER_EXPORT)
    assert [row["n"] for row in checker_rows if row["unprotectable"] == "true"] == ["3"]
    released_rows = read_export(area, confidentiality.RELEASED_EXPORT)
    assert list(released_rows[0]) == [
        *CELL_COLUMNS,
        "suppression",
        "secondary",
        "n_released",
    ]


def test_suppression_of_random_reports_is_safe_and_order_independent(spark, area):
    cells = generate_random_cells(seed=1)
    result, reversed_result = (
        export_with_secondary_suppression(
            spark.createDataFrame(rows, CELLS_SCHEMA), area, MIN_PEOPLE
        ).collect()
        for rows in (cells, cells[::-1])
    )
    assert (
        to_multiset(result) == to_multiset(reversed_result)
        and sum(row.secondary for row in result) > 20
    )
    true_counts = {cell[:4]: cell[4] for cell in cells}
    assert_suppression_safe_and_minimal(
        [row.asDict() | {"n": true_counts[row[:4]]} for row in result]
    )


def test_suppression_is_safe_when_two_tables_share_a_cell(spark):
    rows = [
        (str(seed), cell[:4] in EQUIVALENT_CELLS, *cell)
        for seed in range(400)
        for cell in generate_random_cells(seed)
        if cell[0] == "roll_summary_report"
    ]
    cells_df = spark.createDataFrame(
        rows, f"family string, twin boolean, {CELLS_SCHEMA}"
    )
    primary_df = confidentiality.suppress_and_round(
        cells_df, MIN_PEOPLE, carry=["family", "twin", "n"]
    )
    secondary_df = disclosure.with_secondary(
        primary_df.selectExpr("*", "false total_known"), MIN_PEOPLE
    )
    sections = defaultdict(list)
    for row in disclosure.audit_suppression(secondary_df, MIN_PEOPLE).collect():
        n_released = None if row.secondary else row.n_released
        sections[row.family].append(row.asDict() | {"n_released": n_released})
    for section in sections.values():
        assert_suppression_safe_and_minimal(section)


def test_sample_export_does_not_disclose_suppressed_counts(spark, sample_dir, area):
    queries.secondary_suppression(spark, sample_dir, area.root, seed=3)

    def parse_value(column, text):
        return (
            int(text) if text.isdigit() and column not in CELL_COLUMNS else text or None
        )

    def load_cells(name):
        rows = [
            {x: parse_value(x, row[x]) for x in row} for row in read_export(area, name)
        ]
        return {tuple(row[x] for x in CELL_COLUMNS): row for row in rows}

    checker_cells, released_cells = map(
        load_cells, [confidentiality.CHECKER_EXPORT, confidentiality.RELEASED_EXPORT]
    )
    assert EQUIVALENT_CELLS <= released_cells.keys() == checker_cells.keys()
    assert_suppression_safe_and_minimal(
        [checker_cells[cell] | row for cell, row in released_cells.items()]
    )


def test_export_aborts_if_bounds_disclose_a_cell(spark, area, monkeypatch):
    def skip_secondary_suppression(cells_df, _):
        return cells_df.withColumn("secondary", F.lit(0))

    monkeypatch.setattr(disclosure, "with_secondary", skip_secondary_suppression)
    cells = [
        (REPORT_WITH_KNOWN_TOTALS, "q", "former", str(n), n, 2, 0) for n in (2, 30)
    ]
    with pytest.raises(disclosure.DisclosureError):
        export_with_secondary_suppression(
            spark.createDataFrame(cells, CELLS_SCHEMA), area, MIN_PEOPLE
        )
    assert not Path(area.root, confidentiality.RELEASED_EXPORT).exists()


def test_empty_input_without_seed_warns_and_returns_no_rows(spark, empty_dir):
    with pytest.warns(UserWarning, match="no secret seed"):
        assert queries.secondary_suppression(spark, empty_dir).isEmpty()
