"""Normalise qualifications from all sources into dated award events with a common schema.

Levels run from 1 (school certificate) through 7 (bachelor's degree) to 10 (doctorate). An
overseas qualification of unknown level is -1, so that any local award supersedes it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import month_start
from cohortkit.functions.flags import flag, level_map, literal_map
from cohortkit.functions.text import try_parse_int, code_in
from cohortkit.operators.skew import salted_join
from cohortkit.sources.release import Release

INPUTS = ("survey_responses", "education_records")

LEVEL = "qualification_level"
OVERSEAS_LEVEL = -1

# Source label and date of each census, and the mapping from census qualification code to level.
CENSUS_SOURCES = {"census_2013": "cen2013", "census_2018": "cen2018"}
CENSUS_DATES = {"census_2013": date(2013, 3, 5), "census_2018": date(2018, 3, 6)}
CENSUS_LEVELS = {
    **{f"{level:02}": level for level in range(1, 11)},
    "11": OVERSEAS_LEVEL,
}

# Source label for each education dataset.
EDUCATION_SOURCES = {
    "school": "second",
    "leaver": "leavers",
    "tertiary": "tertiary",
    "industry": "industry",
}

# School leaver attainment codes that map to each level.
LEAVER_ATTAINMENT = {
    1: (13, 14, 15, 16, 17, 60, 70, 80, 90),
    2: (4, 24, 25, 26, 27, 61, 71, 81, 91),
    3: (33, 34, 35, 36, 37, 40, 62, 72, 82, 92),
    4: (43,),
}
# School leavers are included only if they were domestic students in a senior year level.
LEAVER_ELIGIBILITY = "DOMESTIC"
LEAVER_YEARS = (12, 16)

INDUSTRY_LEVELS = range(1, 9)
SCHOOL_LEVELS = (1, 3)
SCHOOL_LEAVING_AGE = 18


def _end_of_school_year(year: Column) -> Column:
    return month_start(year, F.lit(12))


def extract_census_awards(surveys: DataFrame) -> DataFrame:
    """Extract census-reported highest qualifications, dated to census day with a null provider."""
    dataset = F.col("dataset")
    return (
        surveys.filter(dataset.isin(*CENSUS_SOURCES) & F.isnotnull("uid"))
        .select(
            "uid",
            F.lit(None).cast("int").alias("provider_code"),
            literal_map(CENSUS_DATES)[dataset].alias("event_date"),
            literal_map(CENSUS_LEVELS)[F.rtrim("highest_qual_code")].alias(LEVEL),
            literal_map(CENSUS_SOURCES)[dataset].alias("source"),
        )
        .filter(F.isnotnull(LEVEL))
    )


def extract_provider_awards(education: DataFrame) -> DataFrame:
    """Extract school, tertiary and industry training awards in a single scan.

    An industry training enrolment yields one award for each level with a positive award count.
    The other sources record only the year, so their awards are dated to 1 December.
    """
    dataset = F.col("dataset")
    level_code = F.col("level_code")
    is_industry = dataset == "industry"
    is_eligible_leaver = (
        (dataset == "leaver")
        & code_in("eligibility", [LEAVER_ELIGIBILITY])
        & F.col("year_level").between(*LEAVER_YEARS)
    )
    industry_levels = (
        F.when(F.col(f"awarded_{level}") > 0, level) for level in INDUSTRY_LEVELS
    )
    levels = (
        F.when(
            dataset.isin("school", "tertiary") & level_code.between(1, 10),
            F.array(level_code),
        )
        .when(
            is_eligible_leaver,
            F.array(level_map(LEAVER_ATTAINMENT)[F.col("attain_code")]),
        )
        .when(is_industry & F.isnotnull("end_date"), F.array(*industry_levels))
    )
    event_date = F.when(is_industry, F.col("end_date")).otherwise(
        _end_of_school_year(F.col("award_year"))
    )
    return (
        education.filter(dataset.isin(*EDUCATION_SOURCES))
        .select(
            "uid",
            try_parse_int("provider_code").alias("provider_code"),
            event_date.alias("event_date"),
            F.explode(levels).alias(LEVEL),
            literal_map(EDUCATION_SOURCES)[dataset].alias("source"),
        )
        .filter(F.isnotnull(LEVEL))
    )


def extract_all_awards(release: Release) -> DataFrame:
    """Return the union of awards from all six sources."""
    census_awards = extract_census_awards(release["survey_responses"])
    return census_awards.unionByName(
        extract_provider_awards(release["education_records"])
    )


def backdate_school_awards(census_awards: DataFrame, people: DataFrame) -> DataFrame:
    """Backdate school qualifications from census day to the year their holder turned 18."""
    birth_year = F.col("birth_year")
    leaving_date = _end_of_school_year(
        F.when(birth_year.between(1, 9000), birth_year) + SCHOOL_LEAVING_AGE
    )
    should_backdate = F.col(LEVEL).between(*SCHOOL_LEVELS) & (
        leaving_date < F.col("event_date")
    )
    return salted_join(
        census_awards, people.select("uid", "birth_year"), ["uid"], "left"
    ).select(
        "uid",
        "source",
        LEVEL,
        F.when(should_backdate, leaving_date)
        .otherwise(F.col("event_date"))
        .alias("event_date"),
        flag(should_backdate).alias("dated_by_age"),
    )


def count_awards_by_year(awards: DataFrame) -> DataFrame:
    """Count awards, distinct people and distinct providers by year, source and level."""
    return awards.groupBy(
        F.year("event_date").alias("award_year"), "source", LEVEL
    ).agg(
        F.count("*").alias("n_awards"),
        F.count_distinct("uid").alias("n_people"),
        F.count_distinct("provider_code").alias("n_providers"),
    )
