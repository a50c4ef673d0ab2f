"""Infer when each source used each occupation classification, based on all its coded rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.flags import literal_map
from cohortkit.operators.reshape import append
from cohortkit.plans.service.signals import CENSUSES

# Source label for each dataset that has occupation codes.
SURVEY_SOURCES = {
    **{dataset: source for dataset, (source, *_) in CENSUSES.items()},
    "labour": "HLFS",
    "social": "GSS18",
    "social_2021": "GSS18",
}
CONTACT_SOURCES = {"border": "Cust", "hospital": "HOSP"}
VISA_SOURCE = "IMMIG"


def compute_classification_eras(
    surveys: DataFrame, agency_records: DataFrame
) -> DataFrame:
    """Return the date range, record count and person count per source and classification.

    The classification is inferred from the number of digits, the labour survey's old code column,
    and the visa scheme. Treat overlapping eras with care, as the same code may then have two
    meanings. A visa application counts once per classification, on its first decision date.
    """
    dataset = F.col("dataset")
    code_format = _classify_code_format("occupation_code")
    census_date = literal_map({name: day for name, (_, day, _) in CENSUSES.items()})[
        dataset
    ]
    code_formats = F.array(
        code_format,
        F.concat(F.lit("old "), _classify_code_format("old_occupation_code")),
    )
    classified = append(
        surveys.filter(dataset.isin(*SURVEY_SOURCES)).select(
            "uid",
            literal_map(SURVEY_SOURCES)[dataset].alias("source"),
            F.coalesce(census_date, "response_date").alias("day"),
            F.explode(code_formats).alias("classification"),
        ),
        agency_records.filter(dataset.isin(*CONTACT_SOURCES)).select(
            "uid",
            literal_map(CONTACT_SOURCES)[dataset].alias("source"),
            F.col("event_date").alias("day"),
            code_format.alias("classification"),
        ),
        _aggregate_visa_applications(agency_records),
    )
    return (
        classified.filter(F.isnotnull("classification"))
        .groupBy("source", "classification")
        .agg(
            F.min("day").alias("first_used"),
            F.max("day").alias("last_used"),
            F.count("*").alias("n_records"),
            F.count_distinct("uid").alias("n_people"),
        )
    )


def _classify_code_format(col_name: str) -> Column:
    code = F.rtrim(col_name)
    length_label = F.concat(F.length(code).cast("string"), F.lit("-digit"))
    return F.when(code.rlike(r"\A[0-9]{1,6}\z"), length_label).when(
        code != "", "malformed"
    )


def _aggregate_visa_applications(agency_records: DataFrame) -> DataFrame:
    is_decision = F.col("dataset") == "visa_decision"
    scheme = F.coalesce(F.col("scheme_code").cast("string"), F.lit("unknown"))
    code_format = F.concat(
        F.lit("scheme "), scheme, F.lit(" "), _classify_code_format("occupation_code")
    )
    decision_date = F.when(
        is_decision & F.isnotnull("application_uid"), F.col("event_date")
    )
    return (
        agency_records.filter(F.col("dataset").isin("visa_occupation", "visa_decision"))
        .groupBy("uid", "application_uid")
        .agg(
            F.min(decision_date).alias("day"),
            F.collect_set(F.when(~is_decision, code_format)).alias("forms"),
        )
        .withColumns(
            {"source": F.lit(VISA_SOURCE), "classification": F.explode("forms")}
        )
    )
