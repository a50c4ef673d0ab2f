"""Date expressions that return null for invalid dates instead of raising an error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for an open-ended spell.
OPEN_END_DATE = date(9999, 12, 31)

SECONDS_PER_DAY = 86_400


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of a month, or null unless the month is 1-12 and the year 1-9999."""
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def quarter_end(date_col: Column | str) -> Column:
    """Return the last day of the calendar quarter containing ``date_col``."""
    return F.last_day(F.add_months(F.trunc(date_col, "quarter"), 2))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def parse_date_prefix(col_name: str) -> Column:
    """The date with which a text such as ``05MAR18:00:00:00`` starts, in the years 20YY."""
    with_century = F.concat(
        F.substring(col_name, 1, 5), F.lit("20"), F.substring(col_name, 6, 2)
    )
    is_well_formed = F.col(col_name).rlike(r"\A[0-9]{2}[A-Za-z]{3}[0-9]{2}")
    return F.when(is_well_formed, F.try_to_date(with_century, "ddMMMyyyy"))
