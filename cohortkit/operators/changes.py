"""Compare two versions of a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import all_of, flag, total
from cohortkit.operators.reshape import append

# Column that holds each row's change type in a change set.
ACTION_COLUMN = "_change"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def compare_versions(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compare each row of ``new`` with the row of ``old`` that has the same key.

    Adds ``merge_action`` (inserted, updated or unchanged), ``n_changed`` (the number of columns
    that differ) and the struct ``old``; the last two are null for inserted rows. Key and value
    comparisons are null-safe.
    """
    old_rows = old.select(F.struct(*new.columns).alias("old"))
    is_equal = {
        name: F.col(name).eqNullSafe(F.col(f"old.{name}")) for name in new.columns
    }
    n_changed = total(
        flag(~equal) for name, equal in is_equal.items() if name not in key_cols
    )
    action = (
        F.when(F.col("n_changed") > 0, UPDATED)
        .when(F.col("n_changed") == 0, UNCHANGED)
        .otherwise(INSERTED)
    )
    return (
        new.join(old_rows, all_of(is_equal[name] for name in key_cols), "left")
        .withColumn("n_changed", F.when(F.isnotnull("old"), n_changed))
        .withColumn("merge_action", action)
    )


def compute_changes(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``.

    Both inputs must be unique by ``key_cols``. Deleted rows keep their old values. Key and value
    comparisons are null-safe. Columns present only in ``old`` are not compared: they keep their
    values, and are null for inserted rows.
    """
    before, after = F.col("before"), F.col("after")
    join_key = F.struct(*key_cols).alias("key")
    row_struct = F.struct(*new.columns)
    action = (
        F.when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .otherwise(UPDATED)
    )
    old_only_struct = F.struct(
        *(name for name in old.columns if name not in new.columns)
    ).alias("others")
    return (
        old.select(join_key, row_struct.alias("before"), old_only_struct)
        .join(new.select(join_key, row_struct.alias("after")), "key", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            F.coalesce(after, before).alias("row"),
            "others",
            action.alias(ACTION_COLUMN),
        )
        .select("row.*", "others.*", ACTION_COLUMN)
    )


def compare_after_changes(
    old: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compare ``old`` with the result of applying ``changes`` to it.

    Equivalent to :func:`compare_versions`, but only rows with a key in ``changes`` are compared.
    """
    changed_keys = changes.select(F.struct(*key_cols).alias("changed"))
    is_changed = F.struct(*key_cols) == F.col("changed")
    unchanged = old.join(changed_keys, is_changed, "left_anti").withColumns(
        {
            "old": F.struct(*old.columns),
            "n_changed": F.lit(0),
            "merge_action": F.lit(UNCHANGED),
        }
    )
    upserts = changes.filter(F.col(ACTION_COLUMN) != DELETED).select(old.columns)
    return unchanged.unionByName(
        compare_versions(old.join(changed_keys, is_changed, "semi"), upserts, key_cols)
    )


def summarize_changes_by_person(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Return row counts ``n_before`` and ``n_after`` and an overall ``merge_action`` per ``uid``."""
    action = F.col(ACTION_COLUMN)
    n_before = F.count_if(action.isNull())
    n_after = n_before + F.count_if(action == INSERTED) - F.count_if(action == DELETED)
    merge_action = (
        F.when(n_before == 0, INSERTED)
        .when(n_after == 0, DELETED)
        .when(F.count(action) > 0, UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        append(old.select("uid"), changes.select("uid", ACTION_COLUMN))
        .groupBy("uid")
        .agg(
            n_before.alias("n_before"),
            n_after.alias("n_after"),
            merge_action.alias("merge_action"),
        )
    )


def get_changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows of ``new`` with no identical row in ``old``, using null-safe equality."""
    row_struct = F.struct(*new.columns)
    return new.join(
        old.select(row_struct.alias("old")), row_struct == F.col("old"), "left_anti"
    )
