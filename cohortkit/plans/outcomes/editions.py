"""Protect successive editions of a report against differencing attacks.

Comparing a cell across two database releases reveals how many people entered or left it, and a
small difference could identify them. Each project therefore keeps a ledger of the true count behind
every released value. A count close to any ledger entry for its cell reuses that entry's value, and
only a count far enough from all of them gets a new one. Small changes stay hidden until they
accumulate to the threshold, so no value is ever stale by a releasable number of people.

Cells are protected independently. It remains visible when a cell crosses the suppression threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.reshape import make_struct
from cohortkit.plans.outcomes.confidentiality import (
    CELL_COLUMNS,
    CHECKER_EXPORT,
    RELEASED_EXPORT,
    suppress_and_round,
)
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.scratch import materialize
from cohortkit.sources.spreadsheets import write_csv

LEDGER_TABLE = "released_figures"
LEDGER_COLUMNS = [*CELL_COLUMNS, "n", "n_released"]
FIRST = "first"
REPEATED = "repeated"
HELD = "held"
REVISED = "revised"


def reconcile_with_ledger(
    cells: DataFrame, ledger: DataFrame, min_people: int
) -> DataFrame:
    """Reuse the released value of each cell's nearest earlier count, if under ``min_people`` away.

    Adds ``n_stated``, the true count behind the released value, and a ``revision`` status: *first*
    for a cell with no history, *repeated* for a previously released count, *held* for a slightly
    different count that reuses an earlier value, or *revised* for a new value. Ties go to the
    smaller count. Suppressed cells stay suppressed and have nulls in both columns.
    """
    entry = make_struct(n=F.col("n"), figure=F.col("n_released"))
    # The collected list stays small, as each cell has at most one entry per edition.
    history = ledger.groupBy(F.struct(*CELL_COLUMNS).alias("cell")).agg(
        F.collect_list(entry).alias("past")
    )
    candidates = F.transform(
        "past", lambda x: make_struct(distance=F.abs(x.n - F.col("n")), entry=x)
    )
    nearest = F.array_min(candidates)
    is_published = F.isnull("suppression")
    is_small_change = nearest.distance < min_people
    selected_entry = F.when(
        is_published, F.when(is_small_change, nearest.entry).otherwise(entry)
    )
    revision = (
        F.when(F.isnull("past"), FIRST)
        .when(nearest.distance == 0, REPEATED)
        .when(is_small_change, HELD)
        .otherwise(REVISED)
    )
    return cells.join(history, F.struct(*CELL_COLUMNS) == F.col("cell"), "left").select(
        *CELL_COLUMNS,
        "n",
        "suppression",
        F.when(is_published, revision).alias("revision"),
        selected_entry.n.alias("n_stated"),
        selected_entry.figure.alias("n_released"),
    )


def export_edition(counts: DataFrame, area: ProjectArea, min_people: int) -> DataFrame:
    """Export the next edition and a separate copy for the output checker, and return that copy.

    New values are written to the ledger before export, so an interrupted run cannot leave a
    released value unrecorded. The released file does not indicate which values were held.
    """
    cells = materialize(suppress_and_round(counts, min_people, ["n"]))
    ledger = (
        area.read(LEDGER_TABLE)
        if area.has(LEDGER_TABLE)
        else cells.select(LEDGER_COLUMNS).limit(0)
    )
    edition = materialize(reconcile_with_ledger(cells, ledger, min_people))
    new_entries = edition.filter(F.col("revision").isin(FIRST, REVISED)).select(
        LEDGER_COLUMNS
    )
    area.write(LEDGER_TABLE, ledger.unionByName(new_entries))
    write_csv(edition, area.export_folder(CHECKER_EXPORT))
    released_df = edition.select(*CELL_COLUMNS, "suppression", "n_released").orderBy(
        CELL_COLUMNS
    )
    write_csv(released_df, area.export_folder(RELEASED_EXPORT))
    return edition
