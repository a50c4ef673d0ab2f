"""Profile the roll's data quality: duplicate rows, missing ids and conflicting ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import all_of
from cohortkit.operators.reshape import make_struct, stack_structs
from cohortkit.operators.skew import count_copies, repeat_rows

# The roll's column for each type of agency id.
ID_COLUMNS = {"moh": "moh_uid", "msd": "msd_uid", "swn": "swn_nbr"}

# The published label for each combination of non-null ids on a row.
ID_PATTERNS = {
    "Rows identified only by swn": {"swn"},
    "Rows identified only by msd": {"msd"},
    "Rows identified only by moh": {"moh"},
    "Rows identified by swn and msd": {"swn", "msd"},
    "Rows identified by swn and moh": {"swn", "moh"},
    "Rows identified by msd and moh": {"msd", "moh"},
    "Rows identified by all three": {"swn", "msd", "moh"},
}


def profile_completeness(roll_df: DataFrame) -> DataFrame:
    """Count total rows, distinct rows, and distinct rows per id pattern, including zero counts."""
    counts = {
        "Count of rows": F.coalesce(F.sum("n_copies"), F.lit(0)),
        "Count of distinct rows": F.count("*"),
    }
    for label, present_types in ID_PATTERNS.items():
        conditions = (
            F.isnotnull(name) == (id_type in present_types)
            for id_type, name in ID_COLUMNS.items()
        )
        counts[label] = F.count_if(all_of(conditions))
    totals_df = count_copies(roll_df).agg(
        *(count.alias(label) for label, count in counts.items())
    )
    return totals_df.unpivot([], list(counts), "label", "n").orderBy(
        F.desc("n"), "label"
    )


def find_duplicate_rows(roll_df: DataFrame) -> DataFrame:
    """Return every occurrence of each duplicated row, treating null ids as equal."""
    return repeat_rows(count_copies(roll_df).filter(F.col("n_copies") > 1))


def count_partner_ids(roll_df: DataFrame) -> DataFrame:
    """For each agency id, count the distinct ids of each type that share a row with it."""
    id_structs = (
        make_struct(id_type=id_type, id_value=F.col(name))
        for id_type, name in ID_COLUMNS.items()
    )
    return (
        stack_structs(roll_df, roll_df.columns, id_structs)
        .filter(F.isnotnull("id_value"))
        .groupBy("id_type", "id_value")
        .agg(
            *(
                F.count_distinct(name).alias(f"n_{id_type}")
                for id_type, name in ID_COLUMNS.items()
            )
        )
    )


def find_conflicting_ids(roll_df: DataFrame) -> DataFrame:
    """Return the ids that the roll pairs with multiple distinct ids of another type."""
    return count_partner_ids(roll_df).filter(
        F.greatest(*(f"n_{id_type}" for id_type in ID_COLUMNS)) > 1
    )
