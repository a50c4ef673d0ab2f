"""Declared schemas of the tables in a database release.

``uid`` identifies the person; ``moh_uid`` (health), ``msd_uid`` and ``swn_nbr`` (welfare) and
``hlfs_uid`` (labour survey) are agency IDs. Related sources are unioned into one table, with
``dataset`` or ``tier`` as the discriminator. ``received_at`` is the row's ingestion timestamp.
"""

# Data type of all monetary totals.
MONEY_TOTAL = "decimal(22,2)"

SCHEMAS = {
    "payroll": """
        uid bigint, employer_id bigint, period_date date, gross decimal(12,2),
        received_at timestamp
    """,
    "benefit_payments": """
        uid bigint, tier int, serv_code string, start_date date, end_date date, period_nbr int,
        daily_gross decimal(12,2), amount decimal(12,2), received_at timestamp
    """,
    "survey_responses": """
        uid bigint, dataset string, hlfs_uid bigint, response_date date, age_code string,
        occupation_code string, industry_code string, old_occupation_code string,
        old_industry_code string, highest_qual_code string, dif_hearing string,
        dif_seeing string, dif_walking string, dif_remembering string, dif_washing string,
        dif_communication string, received_at timestamp
    """,
    "agency_records": """
        uid bigint, dataset string, event_date date, end_date date, occupation_code string,
        occupation_text string, scheme_code int, application_uid bigint, voyage_id bigint,
        received_at timestamp
    """,
    "life_events": """
        registration_id bigint, dataset string, event_date date, event_year int,
        event_month int, deceased_uid bigint, deceased_text string, party1_uid bigint,
        party1_text string, party2_uid bigint, party2_text string, received_at timestamp
    """,
    "occupation_lookup": """
        occ_text_raw string, dataset string, service_related int, ex_service int
    """,
    "health_assessments": """
        uid bigint, dataset string, moh_uid bigint, assessment_id bigint, client_uid bigint,
        completed_text string, need_code int, assessment_date date, assessment_type string,
        hearing int, vision int, walking int, stairs_perform int, stairs_capacity int,
        mem_short int, mem_procedural int, mem_situational int, mem_long int,
        mem_intellect int, distracted int, bathing int, comm_scale int, received_at timestamp
    """,
    "education_records": """
        uid bigint, dataset string, provider_code string, award_year int, level_code int,
        attain_code int, eligibility string, year_level int, end_date date, awarded_1 int,
        awarded_2 int, awarded_3 int, awarded_4 int, awarded_5 int, awarded_6 int,
        awarded_7 int, awarded_8 int, received_at timestamp
    """,
    "service_roll": """
        moh_uid bigint, msd_uid bigint, swn_nbr bigint
    """,
    "id_crosswalk": """
        uid bigint, dataset string, moh_uid bigint, msd_uid bigint, hlfs_uid bigint,
        swn_nbr bigint
    """,
    "person_details": """
        uid bigint, spine_ind int, birth_year int, sex_code int, ethnicity_1 int,
        ethnicity_2 int, ethnicity_3 int, ethnicity_4 int, ethnicity_5 int, ethnicity_6 int,
        resident_spells array<struct<start_date: date, end_date: date>>
    """,
    "person_quarters": """
        uid bigint, quarter_start date, region_code string, deprivation_decile int
    """,
}
