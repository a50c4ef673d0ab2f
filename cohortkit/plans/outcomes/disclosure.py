"""Secondary suppression: hide additional cells so that no suppressed count can be derived.

The attacker is assumed to know the true count of every published cell, that a cell suppressed for a
small count lies between 1 and the threshold minus 1, and that any other hidden cell is at least the
threshold. Cells sum within tables, identified by ``col1``. All tables in a ``family`` have the same
total, which is public if ``total_known``. The same group of people may appear in several tables of
a family: these duplicate cells are flagged as ``twin`` and have equal counts.

Treating the total, the duplicate count and the remainder of the tables containing duplicates as
three unknowns in one equation makes the constraint graph acyclic. A single round of interval
propagation therefore gives exact bounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

FEW_PEOPLE_REASON = "few people"
# Sentinel for no upper bound: far above any count, yet millions can be summed without overflowing a long.
UNBOUNDED = 1 << 40


class DisclosureError(RuntimeError):
    """Raised when a release would reveal a suppressed count that further suppression could protect."""


def with_secondary(cells: DataFrame, min_people: int) -> DataFrame:
    """Add ``secondary``, set to 1 for additional cells to hide. No single one can safely be published.

    The greedy search starts with all cells hidden and publishes them in descending order of count,
    skipping any that would reveal a suppressed count. Families are processed independently, and
    their size is bounded by the number of categories in a report.
    """

    def flag_secondary_cells(family: pa.Table) -> pa.Table:
        family = family.sort_by(
            [("n", "descending"), ("col1", "ascending"), ("val1", "ascending")]
        )
        return family.append_column(
            "secondary",
            pa.array(_find_required_suppressions(family, min_people), pa.int32()),
        )

    schema = StructType(
        [*cells.schema, StructField("secondary", IntegerType())]
    ).toNullable()
    return cells.groupBy("family").applyInArrow(flag_secondary_cells, schema)


def with_bounds(cells: DataFrame, is_hidden: Column, min_people: int) -> DataFrame:
    """Add ``n_low`` and ``n_high``, the tightest bounds the attacker can derive for each count.

    Both are null for a published cell, and ``n_high`` is null if there is no upper bound.
    """
    is_small_count = F.col("suppression").eqNullSafe(FEW_PEOPLE_REASON)
    is_duplicate = F.col("twin")
    n = F.col("n")
    table_window = Window.partitionBy("family", "col1")
    family_window = Window.partitionBy("family")
    prior_bounds = {
        "low": F.when(~is_hidden, n).when(is_small_count, 1).otherwise(min_people),
        "high": F.when(~is_hidden, n)
        .when(is_small_count, min_people - 1)
        .otherwise(UNBOUNDED),
    }
    df = cells.repartition("family").withColumns(prior_bounds)
    has_duplicate = F.bool_or(is_duplicate).over(table_window)
    known_total = F.when(F.col("total_known"), F.sum(n).over(table_window))
    bound_specs = [("low", "high", F.max, F.greatest), ("high", "low", F.min, F.least)]

    # Upward pass: bound the duplicate count, the remainder of its tables and the total independently.
    for side, _, tightest_agg, tighten in bound_specs:
        cell_bound = F.col(side)
        non_duplicate_sum = F.col(f"sum_{side}")
        df = df.withColumns(
            {
                "has_twin": has_duplicate,
                f"sum_{side}": F.sum(
                    F.when(is_duplicate, 0).otherwise(cell_bound)
                ).over(table_window),
                f"twin_{side}": F.zeroifnull(
                    tightest_agg(F.when(is_duplicate, cell_bound)).over(family_window)
                ),
            }
        ).withColumns(
            {
                f"rest_{side}": tightest_agg(
                    F.when(F.col("has_twin"), non_duplicate_sum)
                ).over(family_window),
                f"total_{side}": tighten(
                    tightest_agg(F.when(~F.col("has_twin"), non_duplicate_sum)).over(
                        family_window
                    ),
                    known_total,
                ),
            }
        )

    # Downward pass: tighten each of the three using the other two, then each cell using its table's sum.
    for side, opposite, _, tighten in bound_specs:
        cell_bound, total_bound, rest_bound, duplicate_bound = (
            F.col(prefix + side) for prefix in ("", "total_", "rest_", "twin_")
        )
        table_bound = F.when(
            F.col("has_twin"),
            tighten(rest_bound, total_bound - F.col(f"twin_{opposite}")),
        )
        table_bound = table_bound.otherwise(
            tighten(total_bound, duplicate_bound + rest_bound)
        )
        other_cells_sum = F.col(f"sum_{opposite}") - F.col(opposite)
        bound = F.when(
            is_duplicate,
            tighten(duplicate_bound, total_bound - F.col(f"rest_{opposite}")),
        )
        bound = bound.otherwise(tighten(cell_bound, table_bound - other_cells_sum))
        df = df.withColumn(
            f"n_{side}", F.when(is_hidden & (bound < UNBOUNDED // 2), bound)
        )
    return df.select(*cells.columns, "n_low", "n_high")


def audit_suppression(cells: DataFrame, min_people: int) -> DataFrame:
    """Add the bounds under the chosen suppression pattern, and two audit flags for suppressed cells.

    A cell is ``unprotectable`` if its count can be derived even with every cell hidden. It is
    ``exposed`` if its count can be derived under this pattern but could have been protected.
    """
    is_suppressed = F.isnotnull("suppression")
    is_disclosed = is_suppressed & F.col("n_low").eqNullSafe(F.col("n_high"))
    all_hidden_df = with_bounds(cells, F.lit(True), min_people).withColumn(
        "unprotectable", is_disclosed
    )
    is_hidden = is_suppressed | (F.col("secondary") == 1)
    bounds_df = with_bounds(
        all_hidden_df.drop("n_low", "n_high"), is_hidden, min_people
    )
    return bounds_df.withColumn("exposed", is_disclosed & ~F.col("unprotectable"))


def _find_required_suppressions(family: pa.Table, min_people: int) -> np.ndarray:
    """Flag the cells that need secondary suppression, greedily publishing cells in input order.

    Bounds are represented as slack: how far a count can decrease (row 0) or increase (row 1) while
    staying consistent with what the attacker knows. A published cell has zero slack.
    """
    n = family["n"].to_numpy()
    is_duplicate = family["twin"].to_numpy()
    is_suppressed = family["suppression"].is_valid().to_numpy()
    is_small_count = family["suppression"].to_numpy() == FEW_PEOPLE_REASON
    table_idx = np.unique(family["col1"].to_numpy(), return_inverse=True)[1]
    has_duplicate = np.bincount(table_idx, is_duplicate) > 0
    prior_total_slack = 0 if family["total_known"][0].as_py() else UNBOUNDED
    prior_slack = np.where(
        is_small_count, [n - 1, min_people - 1 - n], [n - min_people, UNBOUNDED - n]
    )

    def count_disclosed(is_hidden: np.ndarray) -> int:
        cell_slack = prior_slack * is_hidden
        slack_sums = np.array(
            [
                np.bincount(table_idx, side_slack * ~is_duplicate)
                for side_slack in cell_slack
            ]
        )
        duplicate_slack = cell_slack[:, is_duplicate].min(
            1, keepdims=True, initial=UNBOUNDED
        )
        rest_slack = slack_sums[:, has_duplicate].min(
            1, keepdims=True, initial=UNBOUNDED
        )
        total_slack = slack_sums[:, ~has_duplicate].min(
            1, keepdims=True, initial=prior_total_slack
        )
        tightened_rest = np.fmin(rest_slack, total_slack + duplicate_slack[::-1])
        tightened_total = np.fmin(total_slack, duplicate_slack + rest_slack)
        table_slack = np.where(has_duplicate, tightened_rest, tightened_total)
        implied_slack = (
            table_slack[:, table_idx] + (slack_sums[:, table_idx] - cell_slack)[::-1]
        )
        final_slack = np.where(
            is_duplicate,
            np.fmin(duplicate_slack, total_slack + rest_slack[::-1]),
            np.fmin(cell_slack, implied_slack),
        )
        return np.count_nonzero(is_suppressed & ~final_slack.any(0))

    is_hidden = np.ones(len(n), bool)
    n_unprotectable = count_disclosed(is_hidden)
    for cell_idx in np.flatnonzero(~is_suppressed):
        is_hidden[cell_idx] = False
        is_hidden[cell_idx] = count_disclosed(is_hidden) > n_unprotectable
    return (is_hidden & ~is_suppressed).astype(np.int32)
