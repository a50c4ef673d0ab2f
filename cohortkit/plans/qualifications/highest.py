"""The highest qualification that a person holds at a time. Undated awards never count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import OPEN_END_DATE, quarter_end
from cohortkit.operators.skew import salted_join
from cohortkit.operators.spells import join_covering_spells, build_running_max_spells
from cohortkit.plans.qualifications.awards import LEVEL

# Bands of levels: school, certificates and diplomas, degrees.
LEVEL_BANDS = ((1, 3), (4, 6), (7, 10))
DEGREE_BAND = LEVEL_BANDS[-1]

# A level belongs to every quarter whose last day it covers. In SQL, because it is also a view.
QUARTER_SPELLS = f"""
SELECT * FROM (
    SELECT uid, {LEVEL}, trunc(start_date, 'quarter') AS start_date,
           if(end_date = DATE '{OPEN_END_DATE}', end_date, trunc(end_date + 1, 'quarter') - 1)
               AS end_date
    FROM {{table}}
)
WHERE start_date <= end_date
"""


def get_first_awards(awards: DataFrame) -> DataFrame:
    """A person's first award of each level by each provider: all that matters in this module."""
    return (
        awards.filter(F.isnotnull("event_date"))
        .groupBy("uid", LEVEL, "provider_code")
        .agg(F.min("event_date").alias("event_date"))
    )


def spells(awards: DataFrame) -> DataFrame:
    """Each person's highest level over time, as rising spells without gaps."""
    return build_running_max_spells(awards, "uid", LEVEL, "event_date")


def align_spells_to_quarters(level_spells: DataFrame) -> DataFrame:
    """The spells aligned to calendar quarters, so that no quarter has two levels."""
    return level_spells.sparkSession.sql(QUARTER_SPELLS, table=level_spells)


def build_provider_spells(awards: DataFrame, level_spells: DataFrame) -> DataFrame:
    """The part of each spell during which a provider has awarded its level to the person.

    A person has at most one row per level and provider, however many awards they hold.
    """
    firsts = get_first_awards(awards).withColumnRenamed("event_date", "start_date")
    ends = level_spells.drop("start_date")
    return salted_join(firsts, ends, ["uid", LEVEL]).filter(
        F.col("start_date") <= F.col("end_date")
    )


def with_quarter_end_level(quarters: DataFrame, level_spells: DataFrame) -> DataFrame:
    """Add the level held on the last day of each person's quarter."""
    return join_covering_spells(
        quarters, level_spells, "uid", quarter_end("quarter_start")
    )


def with_bands(master: DataFrame, level_spells: DataFrame) -> DataFrame:
    """Set the band columns of the master table, in place of any that it has already.

    All three are 0 for an overseas qualification, and null for no qualification.
    """
    held = with_quarter_end_level(
        master, level_spells.withColumnRenamed(LEVEL, "_held")
    )
    bands = {
        f"qual_level__{low}_{high}": F.col("_held").between(low, high).cast("smallint")
        for low, high in LEVEL_BANDS
    }
    return held.withColumns(bands).drop("_held")


def get_providers_by_quarter(quarters: DataFrame, providers: DataFrame) -> DataFrame:
    """The providers, as ``entity_1``, behind the level held at the end of each quarter."""
    # The master table compresses so well that its file size would get it broadcast when large.
    quarters = quarters.select("uid", "quarter_start").hint("merge")
    return join_covering_spells(
        quarters, providers, "uid", quarter_end("quarter_start"), "inner"
    ).select("uid", F.col("provider_code").alias("entity_1"), "quarter_start")


def get_levels_over_service(
    employment_dates: DataFrame, level_spells: DataFrame
) -> DataFrame:
    """Each employee's level at their first payment, at their last, and now."""
    level, since = F.col(LEVEL), F.col("start_date")
    return (
        employment_dates.join(level_spells, "uid", "left")
        .groupBy("uid", "first_payment", "last_payment")
        .agg(
            F.max(F.when(since <= F.col("first_payment"), level)).alias(
                "level_at_entry"
            ),
            F.max(F.when(since <= F.col("last_payment"), level)).alias("level_at_exit"),
            F.max(level).alias("level_now"),
        )
    )
