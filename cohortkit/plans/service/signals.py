"""Extract military service signals from the thirteen sources that record an occupation.

All signals share an eleven-column schema: ``uid``, ``source``, the raw codes, the dates, the
classifications, ``occ_flag``, ``ind_flag`` and ``ex_service``. ``ind_flag`` is null for sources
that do not record industry. Duplicate input rows produce duplicate signals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.dates import month_start
from cohortkit.functions.flags import flag, literal_map
from cohortkit.functions.text import code_in, text_key
from cohortkit.operators.reshape import (
    ExtractSpec,
    append,
    extract_sources,
    make_struct,
    select_fields,
    stack_structs,
    wanted_by,
)
from cohortkit.operators.skew import salted_join
from cohortkit.plans.service.rules import DEFAULT_RULES, ServiceRules
from cohortkit.sources.release import Release

# Source label, census date and occupation classification for each census.
CENSUSES = {
    "census_2013": ("CEN13", date(2013, 3, 5), "ANZSCO 2006 6-digit"),
    "census_2018": ("CEN18", date(2018, 3, 6), "ANZSCO 2013 6-digit"),
}

# The labour survey changed classification in 2009, but its occupation codes are only granular
# enough to distinguish soldiers from police and firefighters after April 2016.
LABOUR_SURVEY_RECLASSIFICATION_DATE = date(2009, 1, 1)
LABOUR_SURVEY_SIX_DIGIT_START_DATE = date(2016, 4, 1)

# Source label for each registration type.
REGISTRATION_SOURCES = {
    "birth": "BIR",
    "death": "DEA",
    "marriage": "MAR",
    "civil_union": "CIV",
}
PARTY_ROLES = ("deceased", "party1", "party2")

CONTACT_COLUMNS = (
    "uid",
    "dataset",
    "event_date",
    "end_date",
    "occupation_code",
    "occupation_text",
)


def _build_signal_fields(
    source: Column | str,
    occ_code: Column | str,
    occ_standard: Column | str,
    start_date: Column | date,
    **overrides: object,
) -> dict[str, object]:
    """Build a signal's field mapping, defaulting to a single-day occupation with no industry."""
    null_flag = F.lit(None).cast("int")
    return {
        "uid": F.col("uid"),
        "source": source,
        "occ_code": occ_code,
        "ind_code": F.lit(None).cast("string"),
        "start_date": start_date,
        "end_date": start_date,
        "occ_standard": occ_standard,
        "ind_standard": "N/A",
        "occ_flag": 1,
        "ind_flag": null_flag,
        "ex_service": null_flag,
        **overrides,
    }


def _census_extracts(rules: ServiceRules) -> list[ExtractSpec]:
    is_military = code_in("occupation_code", rules.occupations)
    in_defence = code_in("industry_code", rules.industries)
    industry_fields = {
        "ind_code": F.col("industry_code"),
        "ind_standard": "ANZSIC 2006",
        "occ_flag": flag(is_military),
        "ind_flag": flag(in_defence),
    }
    return [
        ExtractSpec(
            [dataset],
            _build_signal_fields(
                source,
                F.col("occupation_code"),
                standard,
                census_date,
                **industry_fields,
            ),
            where=is_military | in_defence,
        )
        for dataset, (source, census_date, standard) in CENSUSES.items()
    ]


def _labour_survey_extract(rules: ServiceRules) -> ExtractSpec:
    response_date = F.col("response_date")
    uses_old_codes = response_date < LABOUR_SURVEY_RECLASSIFICATION_DATE
    is_military = (
        uses_old_codes & code_in("old_occupation_code", rules.early_survey_occupations)
    ) | (
        (response_date > LABOUR_SURVEY_SIX_DIGIT_START_DATE)
        & code_in("occupation_code", rules.occupations)
    )
    in_defence = (
        uses_old_codes & code_in("old_industry_code", rules.early_survey_industries)
    ) | (~uses_old_codes & code_in("industry_code", rules.industries))
    signal_fields = _build_signal_fields(
        "HLFS",
        F.when(uses_old_codes, F.col("old_occupation_code")).otherwise(
            F.col("occupation_code")
        ),
        F.when(uses_old_codes, "NZSCO 1999 3-digit")
        .when(response_date < LABOUR_SURVEY_SIX_DIGIT_START_DATE, "ANZSCO 2006 3-digit")
        .otherwise("ANZSCO 2006 6-digit"),
        response_date,
        ind_code=F.when(uses_old_codes, F.col("old_industry_code")).otherwise(
            F.col("industry_code")
        ),
        ind_standard=F.when(uses_old_codes, "ANZSIC 1996").otherwise("ANZSIC 2006"),
        occ_flag=flag(is_military),
        ind_flag=flag(in_defence),
    )
    return ExtractSpec(["labour"], signal_fields, where=is_military | in_defence)


def _social_survey_extract(rules: ServiceRules) -> ExtractSpec:
    return ExtractSpec(
        ["social", "social_2021"],
        _build_signal_fields(
            "GSS18",
            F.col("occupation_code"),
            "ANZSCO 2013 6-digit",
            F.col("response_date"),
        ),
        where=code_in("occupation_code", rules.occupations),
    )


def _accident_claim_extract(rules: ServiceRules) -> ExtractSpec:
    return ExtractSpec(
        ["accident"],
        _build_signal_fields(
            "ACC",
            rules.five_digit_occupation,
            "NZSCO 1999 5-digit",
            F.col("event_date"),
        ),
        where=code_in("occupation_text", rules.accident_labels),
    )


def _border_journey_extract(rules: ServiceRules) -> ExtractSpec:
    code = F.col("occupation_code")
    is_military = code_in(code, (*rules.border_occupation_groups, *rules.occupations))
    is_four_digit = F.length(F.rtrim(code)) == 4
    standard = F.when(is_four_digit, "ANZSCO 2013 4-digit").otherwise(
        "ANZSCO 2013 6-digit"
    )
    return ExtractSpec(
        ["border"],
        _build_signal_fields("Cust", code, standard, F.col("event_date")),
        where=is_military,
    )


def _extract_with_non_null_uid(surveys: DataFrame, *specs: ExtractSpec) -> DataFrame:
    return extract_sources(surveys.filter(F.isnotnull("uid")), *specs)


def extract_census_signals(
    surveys: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Extract census responses with a military occupation or defence industry, flagged separately."""
    return _extract_with_non_null_uid(surveys, *_census_extracts(rules))


def extract_labour_survey_signals(
    surveys: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Extract labour survey signals using the code columns in effect on the response date."""
    return _extract_with_non_null_uid(surveys, _labour_survey_extract(rules))


def extract_social_survey_signals(
    surveys: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Extract signals from all social survey waves under a single source label."""
    return _extract_with_non_null_uid(surveys, _social_survey_extract(rules))


def extract_survey_signals(
    surveys: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Extract signals from both censuses and both surveys in a single scan."""
    specs = (
        *_census_extracts(rules),
        _labour_survey_extract(rules),
        _social_survey_extract(rules),
    )
    return _extract_with_non_null_uid(surveys, *specs)


def extract_accident_claim_signals(
    records: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Extract signals from accident claims, which store an occupation label instead of a code."""
    return extract_sources(records, _accident_claim_extract(rules))


def extract_border_journey_signals(
    records: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Extract border crossing signals, inferring the classification from the code length."""
    return extract_sources(records, _border_journey_extract(rules))


def deduplicate_military_lookup(lookup: DataFrame) -> DataFrame:
    """Filter the lookup to military entries and deduplicate by dataset and normalized text.

    The result matches the same people without producing duplicate rows in a join.
    """
    return (
        lookup.filter(F.col("service_related") == 1)
        .groupBy(
            "dataset", text_key("occ_text_raw").alias("occ_text_raw"), "service_related"
        )
        .agg(F.max("ex_service").alias("ex_service"))
    )


def _get_dataset_lookup(lookup: DataFrame, dataset: str) -> DataFrame:
    return lookup.filter(F.col("dataset") == dataset).select(
        text_key("occ_text_raw").alias("text_key"), "service_related", "ex_service"
    )


def _hospital_stay_extract(rules: ServiceRules) -> ExtractSpec:
    code = F.col("occupation_code")
    standard = (
        F.when(code_in(code, rules.hospital_1990_occupations), "NZSCO 1990 4-digit")
        .when(code_in(code, rules.hospital_1999_occupations), "NZSCO 1999 4-digit")
        .when(code_in(code, rules.occupations), "ANZSCO 2013 6-digit")
    )
    signal_fields = _build_signal_fields(
        "HOSP",
        F.when(standard.isNotNull(), code).otherwise(F.col("occupation_text")),
        standard.otherwise("Free Text"),
        F.col("event_date"),
        end_date=F.col("end_date"),
        ex_service=F.col("ex_service"),
    )
    is_military = standard.isNotNull() | (F.col("service_related") == 1)
    return ExtractSpec(["hospital"], signal_fields, where=is_military)


def _extract_with_hospital_stays(
    records: DataFrame,
    lookup: DataFrame,
    rules: ServiceRules,
    *other_specs: ExtractSpec,
) -> DataFrame:
    """Extract hospital signals and any ``other_specs`` in a single scan of ``records``."""
    hospital_spec = _hospital_stay_extract(rules)
    join_key = F.when(
        F.col("dataset").isin(*hospital_spec.datasets), text_key("occupation_text")
    )
    candidates = records.filter(
        wanted_by(*other_specs, hospital_spec._replace(where=True))
    ).select(*CONTACT_COLUMNS, join_key.alias("text_key"))
    enriched = salted_join(
        candidates, _get_dataset_lookup(lookup, "hospital"), ["text_key"], "left"
    )
    return extract_sources(enriched, *other_specs, hospital_spec)


def extract_hospital_signals(
    records: DataFrame, lookup: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Extract hospital stays with a military code or free text manually coded as military.

    Free-text matching identifies people the codes miss, such as self-reported retired
    soldiers. A stay produces one row per matching lookup row.
    """
    return _extract_with_hospital_stays(records, lookup, rules)


def extract_agency_contact_signals(
    records: DataFrame, lookup: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Extract accident claim, border crossing and hospital signals. ``records`` may be a stream."""
    other_specs = (_accident_claim_extract(rules), _border_journey_extract(rules))
    if records.isStreaming:
        # Streaming joins use few salt buckets, so rows that need no text lookup bypass the join.
        return append(
            extract_sources(records, *other_specs),
            extract_hospital_signals(records, lookup, rules),
        )
    return _extract_with_hospital_stays(records, lookup, rules, *other_specs)


def aggregate_visa_applications(
    records: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Collect military ``occupations`` and ``decisions`` dates per person and application.

    The set sizes are bounded by the code list and the number of distinct dates, regardless of
    how many rows an application has. ``records`` may be a stream.
    """
    dataset = F.col("dataset")
    code = F.col("occupation_code")
    scheme = F.col("scheme_code")
    is_decision = dataset == "visa_decision"
    is_military = ((scheme == 0) & code_in(code, [rules.five_digit_occupation])) | (
        (scheme == 1) & code_in(code, rules.occupations)
    )
    standard = F.when(scheme == 0, "ANZSCO 1999 5-digit").otherwise(
        "ANZSCO 2006 6-digit"
    )
    occupation = make_struct(occ_code=F.rtrim(code), occ_standard=standard)
    decision = make_struct(decision_date=F.col("event_date"))
    return (
        records.filter(dataset.isin("visa_occupation", "visa_decision"))
        .filter(F.isnotnull("application_uid") & (is_decision | is_military))
        .groupBy("uid", "application_uid")
        .agg(
            F.collect_set(F.when(~is_decision, occupation)).alias("occupations"),
            F.collect_set(F.when(is_decision, decision)).alias("decisions"),
        )
    )


def explode_decided_occupations(applications: DataFrame) -> DataFrame:
    """Explode each application into one row per occupation and decision date."""
    occupations = applications.select("uid", "decisions", F.inline("occupations"))
    return occupations.select("uid", "occ_code", "occ_standard", F.inline("decisions"))


def extract_visa_application_signals(
    records: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return one signal per application, military occupation (by coding scheme) and decision date."""
    signal_fields = _build_signal_fields(
        "IMMIG", F.col("occ_code"), F.col("occ_standard"), F.col("decision_date")
    )
    return select_fields(
        explode_decided_occupations(aggregate_visa_applications(records, rules)),
        signal_fields,
    )


def extract_visa_signals(
    records: DataFrame, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return visa signals deduplicated by person, military occupation and decision date."""
    return extract_visa_application_signals(records, rules).distinct()


def explode_life_event_parties(life_events: DataFrame) -> DataFrame:
    """Explode each registration into one dated row per named party.

    Birth and death dates have month precision, so their date range covers the whole month.
    """
    dataset = F.col("dataset")
    has_month_precision = dataset.isin("birth", "death")
    month = month_start(F.col("event_year"), F.col("event_month"))
    parties = stack_structs(
        life_events.filter(dataset.isin(*REGISTRATION_SOURCES)),
        [
            "registration_id",
            literal_map(REGISTRATION_SOURCES)[dataset].alias("source"),
            F.when(has_month_precision, month)
            .otherwise(F.col("event_date"))
            .alias("start_date"),
            F.when(has_month_precision, F.last_day(month))
            .otherwise(F.col("event_date"))
            .alias("end_date"),
        ],
        (
            make_struct(
                party=party,
                uid=F.col(f"{party}_uid"),
                occupation_text=F.col(f"{party}_text"),
            )
            for party in PARTY_ROLES
        ),
    )
    is_valid_role = (F.col("party") != "deceased") | (
        F.col("source") == REGISTRATION_SOURCES["death"]
    )
    return parties.filter(F.isnotnull("uid") & is_valid_role).select(
        "registration_id",
        "source",
        "party",
        "uid",
        "occupation_text",
        "start_date",
        "end_date",
    )


def extract_life_event_signals(life_events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Extract parents, partners and deceased whose occupation was manually coded as military."""
    military_lookup = _get_dataset_lookup(lookup, "registry").filter(
        F.col("service_related") == 1
    )
    parties = explode_life_event_parties(life_events).withColumn(
        "text_key", text_key("occupation_text")
    )
    matched = salted_join(parties, military_lookup, ["text_key"])
    signal_fields = _build_signal_fields(
        F.col("source"),
        F.col("occupation_text"),
        "Free text",
        F.col("start_date"),
        end_date=F.col("end_date"),
        ex_service=F.col("ex_service"),
    )
    return select_fields(matched, signal_fields)


def extract_single_row_signals(
    release: Release, lookup: DataFrame, rules: ServiceRules
) -> DataFrame:
    """Extract all signals derived from a single source row, which excludes only visas."""
    return append(
        extract_survey_signals(release["survey_responses"], rules),
        extract_agency_contact_signals(release["agency_records"], lookup, rules),
        extract_life_event_signals(release["life_events"], lookup),
    )


def extract_all_signals(
    release: Release, rules: ServiceRules = DEFAULT_RULES
) -> DataFrame:
    """Return the union of signals from all thirteen sources."""
    return append(
        extract_single_row_signals(release, release["occupation_lookup"], rules),
        extract_visa_signals(release["agency_records"], rules),
    )
