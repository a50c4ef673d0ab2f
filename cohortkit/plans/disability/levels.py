"""Recode five sources to a common observation schema and aggregate them into records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from cohortkit.functions.dates import parse_date_prefix
from cohortkit.functions.flags import any_of, flag, level_map
from cohortkit.functions.text import try_parse_int, code_in
from cohortkit.operators.reshape import (
    ExtractSpec,
    append,
    extract_sources,
    make_struct,
    stack_structs,
)
from cohortkit.operators.skew import many_to_many_join, salted_join
from cohortkit.plans.disability import scales
from cohortkit.plans.disability.scales import (
    ANY_LEVEL_COLUMN,
    HIGH_LEVEL,
    LEVEL_COLUMNS,
    MEASURES,
)
from cohortkit.sources.release import Release
from cohortkit.sources.scratch import materialize

INPUTS = ("survey_responses", "health_assessments", "id_crosswalk")

OBSERVATION_SCHEMA = StructType(
    [
        StructField("uid", LongType()),
        StructField("record_source", StringType()),
        StructField("event_date", DateType()),
        *(StructField(name, IntegerType()) for name in LEVEL_COLUMNS),
    ]
)

# A needs assessment consists of header and line rows, joined on a three-column key.
NEEDS_HEADER = "needs_assessment"
NEEDS_LINE = "support_need"
ASSESSMENT_KEY = ["moh_uid", "assessment_id", "client_uid"]

# Sources that identify people only by an agency ID.
LABOUR_SOURCE, NEEDS_SOURCE = "HLFS", "SOCRATES"
AGENCY_IDS = {LABOUR_SOURCE: "hlfs_uid", NEEDS_SOURCE: "moh_uid"}


def _observation_fields(
    id_column: str,
    source: str,
    event_date: Column | date,
    level_fn: Callable[[str], Column],
) -> dict[str, object]:
    level_exprs = {f"dv_{measure}": level_fn(measure) for measure in MEASURES}
    return {
        id_column: F.col(id_column),
        "record_source": source,
        "event_date": event_date,
        **level_exprs,
    }


def _interview_spec(dataset: str, id_column: str, source: str) -> ExtractSpec:
    answer_to_level = level_map(scales.SURVEY_ANSWERS)
    fields = _observation_fields(
        id_column,
        source,
        F.col("response_date"),
        lambda measure: answer_to_level[F.rtrim(f"dif_{measure}")],
    )
    return ExtractSpec([dataset], fields)


def _extract_census_and_social_survey(surveys_df: DataFrame) -> DataFrame:
    answer_to_level = level_map(scales.CENSUS_ANSWERS)
    census_spec = ExtractSpec(
        ["census_2018"],
        _observation_fields(
            "uid",
            "CEN2018",
            scales.CENSUS_OBSERVATION_DATE,
            lambda measure: answer_to_level[try_parse_int(f"dif_{measure}")],
        ),
        where=~code_in("age_code", scales.UNDER_FIVE_AGE_CODES),
    )
    return extract_sources(
        surveys_df.filter(F.isnotnull("uid")),
        census_spec,
        _interview_spec("social", "uid", "GSS"),
    )


def _extract_labour_survey(surveys_df: DataFrame) -> DataFrame:
    return extract_sources(
        surveys_df, _interview_spec("labour_disability", "hlfs_uid", LABOUR_SOURCE)
    )


def _need_levels() -> dict[str, Column]:
    return {
        f"dv_{measure}": F.when(F.col("need_code").isin(*codes), HIGH_LEVEL)
        for measure, codes in scales.SUPPORT_NEEDS.items()
    }


def _extract_assessed_needs(assessments_df: DataFrame) -> DataFrame:
    """Return the maximum levels of each needs assessment, with one row per distinct header date."""
    is_header = F.col("dataset") == NEEDS_HEADER
    date_struct = make_struct(event_date=parse_date_prefix("completed_text"))
    return (
        assessments_df.filter(F.col("dataset").isin(NEEDS_HEADER, NEEDS_LINE))
        .dropna(subset=ASSESSMENT_KEY)
        .groupBy(ASSESSMENT_KEY)
        .agg(
            F.collect_set(F.when(is_header, date_struct)).alias("days"),
            *(
                F.max(F.when(~is_header, level)).alias(c)
                for c, level in _need_levels().items()
            ),
        )
        .withColumn("record_source", F.lit(NEEDS_SOURCE))
        .select("moh_uid", "record_source", F.inline("days"), *LEVEL_COLUMNS)
    )


def _aggregate_max_levels(observations: DataFrame) -> DataFrame:
    """Group by all non-level columns and take the maximum of each level."""
    group_keys = [name for name in observations.columns if name not in LEVEL_COLUMNS]
    return observations.groupBy(*group_keys).agg(
        *(F.max(name).alias(name) for name in LEVEL_COLUMNS)
    )


def _get_id_links(crosswalk_df: DataFrame, *agency_id_columns: str) -> DataFrame:
    concordance_df = crosswalk_df.filter(F.col("dataset") == "concordance")
    return concordance_df.filter(any_of(map(F.isnotnull, agency_id_columns))).select(
        "uid", *agency_id_columns
    )


def extract_survey_observations(
    surveys_df: DataFrame, crosswalk_df: DataFrame
) -> DataFrame:
    """Return one observation per census form or interview, mapping labour survey IDs to ``uid``."""
    labour_df = many_to_many_join(
        _extract_labour_survey(surveys_df),
        _get_id_links(crosswalk_df, "hlfs_uid"),
        ["hlfs_uid"],
    )
    return append(
        _extract_census_and_social_survey(surveys_df), labour_df.drop("hlfs_uid")
    )


def extract_support_need_observations(
    assessments_df: DataFrame, crosswalk_df: DataFrame
) -> DataFrame:
    """Return one observation per support need, matching assessment header and linked person."""
    headers_df = assessments_df.filter(F.col("dataset") == NEEDS_HEADER).select(
        *ASSESSMENT_KEY, parse_date_prefix("completed_text").alias("event_date")
    )
    lines_df = assessments_df.filter(F.col("dataset") == NEEDS_LINE).select(
        *ASSESSMENT_KEY, "need_code"
    )
    # Materialize so that hot key detection in the next join does not recompute this join.
    linked_headers_df = materialize(
        many_to_many_join(
            headers_df, _get_id_links(crosswalk_df, "moh_uid"), ["moh_uid"]
        )
    )
    return (
        many_to_many_join(linked_headers_df, lines_df, ASSESSMENT_KEY)
        .withColumns({"record_source": F.lit(NEEDS_SOURCE), **_need_levels()})
        .select(OBSERVATION_SCHEMA.names)
    )


def extract_aged_care_observations(assessments_df: DataFrame) -> DataFrame:
    """Return one observation per full aged-care assessment, with each measure's maximum item level."""
    scale_maps = {
        name: level_map(scale) for name, scale in scales.AGED_CARE_SCALES.items()
    }

    def max_item_level(measure: str) -> Column:
        item_levels = [
            scale_maps[scale_name][F.col(item)]
            for item, scale_name in scales.AGED_CARE_ITEMS[measure].items()
        ]
        return F.greatest(*item_levels) if len(item_levels) > 1 else item_levels[0]

    is_eligible = F.isnotnull("uid") & ~code_in(
        "assessment_type", [scales.CONTACT_ASSESSMENT]
    )
    fields = _observation_fields(
        "uid", "IRAI", F.col("assessment_date"), max_item_level
    )
    return extract_sources(
        assessments_df, ExtractSpec(["aged_care"], fields, where=is_eligible)
    )


def worst_per_day(observations: DataFrame) -> DataFrame:
    """Return one record per person, source and day, with maximum levels and two overall indicators."""
    max_level = F.greatest(*LEVEL_COLUMNS)
    return (
        _aggregate_max_levels(observations.to(OBSERVATION_SCHEMA))
        .filter(max_level.isNotNull())
        .withColumns(
            {
                "overall_dv_indication": flag(max_level == HIGH_LEVEL),
                ANY_LEVEL_COLUMN: max_level,
            }
        )
    )


def build_disability_records(release: Release) -> DataFrame:
    """Build disability records from all five sources."""
    return worst_per_day(build_linked_observations(release))


def build_linked_observations(release: Release) -> DataFrame:
    """Union the observations of all five sources by ``uid``. Duplicate counts are not meaningful.

    Observations and links are both deduplicated before the join, so duplicates cause no fan-out.
    """
    surveys_df = release["survey_responses"]
    assessments_df = release["health_assessments"]
    unlinked_df = append(
        _extract_labour_survey(surveys_df).withColumnRenamed("hlfs_uid", "agency_id"),
        _extract_assessed_needs(assessments_df).withColumnRenamed(
            "moh_uid", "agency_id"
        ),
    )
    links_df = stack_structs(
        _get_id_links(release["id_crosswalk"], *AGENCY_IDS.values()),
        ["uid"],
        (
            make_struct(record_source=source, agency_id=F.col(id_column))
            for source, id_column in AGENCY_IDS.items()
        ),
    ).dropna()
    linked_df = salted_join(
        links_df.distinct(),
        _aggregate_max_levels(unlinked_df),
        ["record_source", "agency_id"],
    )
    uid_keyed_dfs = _extract_census_and_social_survey(
        surveys_df
    ), extract_aged_care_observations(assessments_df)
    return append(*uid_keyed_dfs, linked_df).to(OBSERVATION_SCHEMA)
