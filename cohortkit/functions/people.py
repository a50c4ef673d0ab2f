"""Expressions over the columns of ``person_details``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ethnic groups, in the order of the columns ethnicity_1 to ethnicity_6.
ETHNIC_GROUPS = ("European", "Maori", "Pacific", "Asian", "MELAA", "Other")
ETHNICITY_COLUMNS = {
    group: f"ethnicity_{n}" for n, group in enumerate(ETHNIC_GROUPS, start=1)
}

MALE = 1
FEMALE = 2

# Ages at or above this are top-coded into a single group in published output.
AGE_CAP = 90


def is_resident_between(start_date: Column, end_date: Column) -> Column:
    """Check whether any resident spell overlaps the period. Spells with a null date never match."""
    return F.exists(
        "resident_spells",
        lambda spell: (spell["start_date"] <= end_date)
        & (spell["end_date"] >= start_date),
    )


def is_resident_in_year(year: int) -> Column:
    """Check whether the person was resident at any time in a calendar year."""
    return is_resident_between(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))


def age_in_year(year: Column | int) -> Column:
    """Return the age that the person reaches in the given year."""
    return year - F.col("birth_year").cast("bigint")


def demographic_columns(year: Column | int) -> dict[str, Column]:
    """Return the demographic dimensions for cohort tables, keyed by published column name."""
    age = age_in_year(year)
    return {
        "Age": F.when(age >= AGE_CAP, f"{AGE_CAP}+").otherwise(age.cast("string")),
        "Sex": F.col("sex_code"),
        **{group: F.col(col_name) for group, col_name in ETHNICITY_COLUMNS.items()},
    }
