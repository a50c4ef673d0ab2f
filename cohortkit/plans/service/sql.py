"""DuckDB SQL for service signals, payroll, pensions and the cohort, using the default rules."""

from cohortkit.plans.service.cohort import INDUSTRY_FLAGS, OCCUPATION_FLAGS
from cohortkit.plans.sql import (
    PAYROLL_DAYS,
    RESIDENT_SPELLS,
    demographic_cells_sql,
    received_before,
)

MILITARY_OCCUPATION_CODES = "'111212', '139111', '139211', '441111'"

SIGNAL_COLUMNS = """
    uid, source, occ_code, ind_code, start_date, end_date, occ_standard, ind_standard,
    occ_flag, ind_flag, ex_service
"""


def _occupation_signal_sql(subquery: str) -> str:
    return f"""
    SELECT {SIGNAL_COLUMNS}
    FROM (SELECT *, NULL::VARCHAR AS ind_code, 'N/A' AS ind_standard, 1 AS occ_flag,
                 NULL::INT AS ind_flag
          FROM ({subquery}))
    """


CENSUS_SIGNALS = f"""
SELECT uid, source, occupation_code AS occ_code, industry_code AS ind_code,
       census_day AS start_date, census_day AS end_date, occ_standard,
       'ANZSIC 2006' AS ind_standard,
       if(rtrim(occupation_code, ' ') IN ({MILITARY_OCCUPATION_CODES}), 1, 0) AS occ_flag,
       if(upper(rtrim(industry_code, ' ')) = 'O760000', 1, 0) AS ind_flag,
       NULL::INT AS ex_service
FROM survey_responses
JOIN (VALUES ('census_2013', 'CEN13', DATE '2013-03-05', 'ANZSCO 2006 6-digit'),
             ('census_2018', 'CEN18', DATE '2018-03-06', 'ANZSCO 2013 6-digit')
     ) AS census(dataset, source, census_day, occ_standard) USING (dataset)
WHERE uid IS NOT NULL AND occ_flag + ind_flag > 0
"""

LABOUR_SURVEY_SIGNALS = f"""
WITH eras(first_day, last_day, is_early, occ_standard, occupations, ind_standard, industry) AS (
    VALUES (DATE '-infinity', DATE '2008-12-31', true, 'NZSCO 1999 3-digit', ['011'],
            'ANZSIC 1996', 'M820'),
           (DATE '2009-01-01', DATE '2016-03-31', false, 'ANZSCO 2006 3-digit', [],
            'ANZSIC 2006', 'O760000'),
           (DATE '2016-04-01', DATE '2016-04-01', false, 'ANZSCO 2006 6-digit', [],
            'ANZSIC 2006', 'O760000'),
           (DATE '2016-04-02', DATE 'infinity', false, 'ANZSCO 2006 6-digit', [{MILITARY_OCCUPATION_CODES}],
            'ANZSIC 2006', 'O760000')
)
SELECT uid, 'HLFS' AS source,
       if(is_early, old_occupation_code, occupation_code) AS occ_code,
       if(is_early, old_industry_code, industry_code) AS ind_code,
       response_date AS start_date, response_date AS end_date, occ_standard, ind_standard,
       if(list_contains(occupations, rtrim(occ_code, ' ')), 1, 0) AS occ_flag,
       if(upper(rtrim(ind_code, ' ')) = industry, 1, 0) AS ind_flag,
       NULL::INT AS ex_service
FROM survey_responses JOIN eras ON response_date BETWEEN first_day AND last_day
WHERE dataset = 'labour' AND uid IS NOT NULL AND occ_flag + ind_flag > 0
"""

SOCIAL_SURVEY_SIGNALS = _occupation_signal_sql(f"""
SELECT uid, 'GSS18' AS source, occupation_code AS occ_code, response_date AS start_date,
       response_date AS end_date, 'ANZSCO 2013 6-digit' AS occ_standard, NULL::INT AS ex_service
FROM survey_responses
WHERE dataset IN ('social', 'social_2021') AND uid IS NOT NULL
  AND rtrim(occupation_code, ' ') IN ({MILITARY_OCCUPATION_CODES})
""")

ACCIDENT_CLAIM_SIGNALS = _occupation_signal_sql("""
SELECT uid, 'ACC' AS source, '51551' AS occ_code, event_date AS start_date,
       event_date AS end_date, 'NZSCO 1999 5-digit' AS occ_standard, NULL::INT AS ex_service
FROM agency_records
WHERE dataset = 'accident' AND lower(rtrim(occupation_text, ' ')) = 'armed forces'
""")

BORDER_JOURNEY_SIGNALS = _occupation_signal_sql(f"""
SELECT uid, 'Cust' AS source, occupation_code AS occ_code, event_date AS start_date,
       event_date AS end_date, NULL::INT AS ex_service,
       'ANZSCO 2013 ' || length(rtrim(occupation_code, ' ')) || '-digit' AS occ_standard
FROM agency_records
WHERE dataset = 'border' AND rtrim(occupation_code, ' ') IN ('1392', '4411', {MILITARY_OCCUPATION_CODES})
""")

DECIDED_VISA_OCCUPATIONS = f"""
SELECT DISTINCT uid, rtrim(o.occupation_code, ' ') AS occ_code, d.event_date AS decision_date
FROM agency_records o JOIN agency_records d USING (uid, application_uid)
WHERE o.dataset = 'visa_occupation' AND d.dataset = 'visa_decision'
  AND CASE o.scheme_code WHEN 0 THEN occ_code = '51551' WHEN 1 THEN occ_code IN ({MILITARY_OCCUPATION_CODES}) END
"""

VISA_SIGNALS = _occupation_signal_sql(f"""
SELECT uid, 'IMMIG' AS source, occ_code, decision_date AS start_date, decision_date AS end_date,
       if(occ_code = '51551', 'ANZSCO 1999 5-digit', 'ANZSCO 2006 6-digit') AS occ_standard,
       NULL::INT AS ex_service
FROM ({DECIDED_VISA_OCCUPATIONS})
""")

LIFE_EVENT_PARTIES = """
WITH events AS (
    SELECT *, upper(left(dataset, 3)) AS source,
           CASE WHEN dataset IN ('marriage', 'civil_union') THEN event_date
                WHEN event_month BETWEEN 1 AND 12 AND event_year BETWEEN 1 AND 9999
                THEN make_date(event_year, event_month, 1) END AS start_date,
           if(dataset IN ('birth', 'death'), last_day(start_date), start_date) AS end_date
    FROM life_events
    WHERE dataset IN ('birth', 'death', 'marriage', 'civil_union')
), parties AS (
    SELECT *, 'party1' AS party, party1_uid AS uid, party1_text AS occupation_text FROM events
    UNION ALL SELECT *, 'party2', party2_uid, party2_text FROM events
    UNION ALL SELECT *, 'deceased', deceased_uid, deceased_text FROM events WHERE source = 'DEA'
)
SELECT registration_id, source, party, uid, occupation_text, start_date, end_date
FROM parties WHERE uid IS NOT NULL
"""

LIFE_EVENT_SIGNALS = _occupation_signal_sql(f"""
SELECT uid, source, occupation_text AS occ_code, start_date, end_date,
       'Free text' AS occ_standard, ex_service
FROM ({LIFE_EVENT_PARTIES})
JOIN occupation_lookup ON lower(rtrim(occupation_text, ' ')) = lower(rtrim(occ_text_raw, ' '))
WHERE dataset = 'registry' AND service_related = 1
""")

HOSPITAL_SIGNALS = _occupation_signal_sql(f"""
WITH listed(code, standard) AS (
    VALUES ('0111', 'NZSCO 1990 4-digit'), ('5155', 'NZSCO 1999 4-digit')
    UNION ALL SELECT unnest([{MILITARY_OCCUPATION_CODES}]), 'ANZSCO 2013 6-digit'
)
SELECT uid, 'HOSP' AS source, if(code IS NULL, occupation_text, occupation_code) AS occ_code,
       event_date AS start_date, end_date, coalesce(standard, 'Free Text') AS occ_standard,
       ex_service
FROM agency_records stay
LEFT JOIN listed ON code = rtrim(occupation_code, ' ')
LEFT JOIN occupation_lookup coded
       ON coded.dataset = stay.dataset
      AND lower(rtrim(occupation_text, ' ')) = lower(rtrim(occ_text_raw, ' '))
WHERE stay.dataset = 'hospital' AND (code IS NOT NULL OR service_related = 1)
""")

AGENCY_CONTACT_SIGNALS = f"""
({ACCIDENT_CLAIM_SIGNALS}) UNION ALL ({BORDER_JOURNEY_SIGNALS}) UNION ALL ({HOSPITAL_SIGNALS})
"""

SERVICE_SIGNALS = f"""
({CENSUS_SIGNALS}) UNION ALL ({LABOUR_SURVEY_SIGNALS}) UNION ALL ({SOCIAL_SURVEY_SIGNALS})
UNION ALL ({AGENCY_CONTACT_SIGNALS}) UNION ALL ({VISA_SIGNALS}) UNION ALL ({LIFE_EVENT_SIGNALS})
"""

DEFENCE_EMPLOYER_DISCOVERY = f"""
WITH jobs AS (
    SELECT DISTINCT uid, employer_id FROM payroll
    WHERE year(period_date) = 2018 AND month(period_date) = 3 AND employer_id IS NOT NULL
      AND uid IN (SELECT uid FROM survey_responses
                  WHERE dataset = 'census_2018' AND rtrim(occupation_code, ' ') IN ({MILITARY_OCCUPATION_CODES}))
)
SELECT employer_id, count(*) AS n_people,
       count(*) / (SELECT count(DISTINCT uid) FROM jobs) AS people_share,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS employer_rank
FROM jobs GROUP BY employer_id
"""

DEFENCE_PAYMENTS = "SELECT * FROM payroll WHERE employer_id = 7600001 AND gross > 5"

PAYROLL_TENURE = f"""
SELECT uid, min(period_date) AS first_payment, last_payment,
       (sum(gross) FILTER (period_date >= last_payment - INTERVAL 1 YEAR))::DECIMAL(22, 2)
           AS earnings_last12months,
       (last_payment < DATE '2021-05-01')::INT AS ir_prevemployee,
       1 - ir_prevemployee AS ir_currentemployee,
       max(1) FILTER (year(period_date) = 2019) AS employee2019,
       max(1) FILTER (year(period_date) = 2021) AS employee2021
FROM (SELECT *, max(period_date) OVER (PARTITION BY uid) AS last_payment FROM ({DEFENCE_PAYMENTS}))
GROUP BY uid, last_payment
"""

PAYROLL_SERVICE_SPELLS = f"""
WITH numbered AS (
    SELECT *, year(period_date) * 12 + month(period_date) AS month_nbr FROM ({DEFENCE_PAYMENTS})
), runs AS (
    SELECT *, month_nbr - dense_rank() OVER (PARTITION BY uid ORDER BY month_nbr) AS run
    FROM numbered
)
SELECT uid, (row_number() OVER (PARTITION BY uid ORDER BY run))::INT AS spell_nbr,
       date_trunc('month', min(period_date))::DATE AS start_date,
       last_day(max(period_date)) AS end_date, count(DISTINCT month_nbr)::INT AS n_months,
       sum(gross)::DECIMAL(22, 2) AS total_gross
FROM runs GROUP BY uid, run
"""

PENSION_PAYMENTS = """
SELECT uid, tier, rtrim(serv_code, ' ') AS serv_code, start_date, end_date,
       if(tier = 3, end_date - start_date, period_nbr)::INT AS length_days,
       if(tier = 3, amount, period_nbr * daily_gross::DECIMAL(22, 2))::DECIMAL(22, 2)
           AS total_payment
FROM benefit_payments
JOIN (VALUES (1, ['181']), (2, ['202', '208', '209', '210', '271']),
             (3, ['250', '260', '263', '270', '271', '272'])) AS listed(tier, codes) USING (tier)
WHERE list_contains(codes, rtrim(serv_code, ' '))
"""

PENSION_SUMMARY = f"""
SELECT uid,
       bool_or(tier = 1)::INT AS msd_pension, min(start_date) FILTER (tier = 1) AS first_t1,
       bool_or(tier = 2)::INT AS msd_supplementary, min(start_date) FILTER (tier = 2) AS first_t2,
       bool_or(tier = 3)::INT AS msd_lumpsum, min(start_date) FILTER (tier = 3) AS first_t3,
       1 AS msd_anypayment
FROM ({PENSION_PAYMENTS}) GROUP BY uid
"""

PENSION_RECEIPT_RANGES = f"""
SELECT uid, serv_code, min(start_date) AS earliest_receipt, max(end_date) AS latest_receipt
FROM ({PENSION_PAYMENTS}) GROUP BY ALL
"""

PENSION_CODE_AUDIT = f"""
WITH payments AS (SELECT * REPLACE (rtrim(serv_code, ' ') AS serv_code) FROM benefit_payments)
SELECT tier, serv_code, count(*) AS n_payments, count(DISTINCT uid) AS n_people,
       min(start_date) AS first_start, max(start_date) AS last_start,
       coalesce(listed, 0) AS counted
FROM payments
LEFT JOIN (SELECT DISTINCT tier, serv_code, 1 AS listed FROM ({PENSION_PAYMENTS}))
     USING (tier, serv_code)
WHERE serv_code IN ('179', '181', '201', '202', '203', '205', '208', '209', '210', '211',
                    '250', '260', '263', '270', '271', '272')
GROUP BY ALL
"""

PENSION_SPELL_CHECKS = f"""
WITH paid AS (
    SELECT DISTINCT uid, day
    FROM ({PENSION_PAYMENTS}) JOIN ({PAYROLL_DAYS}) ON day BETWEEN start_date AND end_date
    WHERE tier < 3
), found AS (
    SELECT *, 'paid' AS finding FROM paid
    UNION ALL
    SELECT *, 'while serving' FROM paid
    SEMI JOIN ({PAYROLL_SERVICE_SPELLS}) s
         ON s.uid = paid.uid AND day BETWEEN start_date AND end_date
    UNION ALL
    SELECT *, 'not resident' FROM paid
    ANTI JOIN ({RESIDENT_SPELLS}) r ON r.uid = paid.uid AND day BETWEEN start_date AND end_date
)
SELECT uid, min(day) AS start_date, max(day) AS end_date, finding
FROM (SELECT *, day - row_number() OVER (PARTITION BY uid, finding ORDER BY day)::INT AS run
      FROM found)
GROUP BY uid, finding, run
"""


def _max_flag_per_source_sql(flag_column: str, alias_by_source: dict[str, str]) -> str:
    return ", ".join(
        f"max({flag_column}) FILTER (source = '{source}') AS {alias}"
        for source, alias in alias_by_source.items()
    )


SERVICE_COHORT = f"""
WITH flags AS (
    SELECT uid, {_max_flag_per_source_sql("occ_flag", OCCUPATION_FLAGS)}, max(occ_flag) AS occ_any,
           {_max_flag_per_source_sql("ind_flag", INDUSTRY_FLAGS)}
    FROM ({SERVICE_SIGNALS}) GROUP BY uid
)
SELECT * EXCLUDE (first_payment, last_payment, earnings_last12months, employee2019, employee2021),
       if(year(last_payment) >= 2019, 0, 1) AS former_2019,
       if(year(last_payment) >= 2018, 0, 1) AS former_1_year_2019,
       if(year(last_payment) >= 2021, 0, 1) AS former_2021,
       if(year(last_payment) >= 2020, 0, 1) AS former_1_year_2021,
       employee2019, employee2021
FROM flags FULL JOIN ({PENSION_SUMMARY}) USING (uid) FULL JOIN ({PAYROLL_TENURE}) USING (uid)
"""

EARLIER_COHORT = received_before(
    SERVICE_COHORT,
    "2020-10-01 00:00:00+00",
    [
        "survey_responses",
        "agency_records",
        "life_events",
        "payroll",
        "benefit_payments",
    ],
)

COHORT_CHANGES = f"""
WITH earlier AS ({EARLIER_COHORT}), latest AS ({SERVICE_COHORT}),
differences AS (
    SELECT uid, count(*) FILTER (a.cell <> b.cell)::INT AS n_changed
    FROM (UNPIVOT (SELECT uid, coalesce(COLUMNS(* EXCLUDE uid)::VARCHAR, '') AS '\\0' FROM earlier)
          ON COLUMNS(* EXCLUDE uid) INTO NAME indicator VALUE cell) a
    JOIN (UNPIVOT (SELECT uid, coalesce(COLUMNS(* EXCLUDE uid)::VARCHAR, '') AS '\\0' FROM latest)
          ON COLUMNS(* EXCLUDE uid) INTO NAME indicator VALUE cell) b USING (uid, indicator)
    GROUP BY uid
)
SELECT uid,
       CASE WHEN n_changed IS NULL THEN 'inserted' WHEN n_changed = 0 THEN 'unchanged'
            ELSE 'updated' END AS merge_action,
       n_changed, earlier.former_1_year_2021 AS old_former_1_year_2021,
       latest.former_1_year_2021 AS new_former_1_year_2021
FROM latest LEFT JOIN earlier USING (uid) LEFT JOIN differences USING (uid)
"""

EVIDENCE = f"""
SELECT uid, source, start_date FROM ({SERVICE_SIGNALS})
UNION ALL SELECT uid, 'IR', first_payment FROM ({PAYROLL_TENURE})
UNION ALL SELECT uid, 'MSD', start_date FROM ({PENSION_PAYMENTS})
"""

COHORT_FIRST_IDENTIFICATION = f"""
SELECT uid, min(start_date) AS first_date,
       first(source ORDER BY start_date, source) FILTER (start_date IS NOT NULL) AS first_source,
       count(DISTINCT source)::INT AS n_sources
FROM ({EVIDENCE}) GROUP BY uid
"""


def _source_label_sql(min_flag: int) -> str:
    return f"""
    CASE concat(if(occ_any >= {min_flag}, 'O', ''),
                if(greatest(ind_cen13, ind_cen18, ind_hlfs) >= {min_flag}, 'I', ''),
                if(msd_anypayment >= {min_flag}, 'P', ''),
                if(greatest(ir_prevemployee, ir_currentemployee) >= {min_flag}, 'E', ''))
        WHEN '' THEN 'Not found' WHEN 'O' THEN 'Only occupation' WHEN 'I' THEN 'Only industry'
        WHEN 'P' THEN 'Only pensions' WHEN 'E' THEN 'Only employees'
        WHEN 'OI' THEN 'Occupation and industry' WHEN 'OP' THEN 'Occupation and Pensions'
        WHEN 'OE' THEN 'Occupation and employees' WHEN 'IP' THEN 'Industry and pensions'
        WHEN 'IE' THEN 'Industry and employee' WHEN 'PE' THEN 'Employee and pensions'
        ELSE 'Three or more sources' END
    """


COHORT_SOURCE_LABELS = f"""
SELECT uid, {_source_label_sql(0)} AS sources, {_source_label_sql(1)} AS strict_sources FROM ({SERVICE_COHORT})
"""

COHORT_SOURCE_OVERLAP = f"""
WITH found AS (SELECT source, list(DISTINCT uid) AS people FROM ({EVIDENCE}) GROUP BY source)
SELECT a.source AS source_a, b.source AS source_b, len(a.people) AS n_a, len(b.people) AS n_b,
       len(list_intersect(a.people, b.people)) AS n_both, n_both / (n_a + n_b - n_both) AS jaccard
FROM found a JOIN found b ON a.source < b.source
"""

SIGNAL_PAYROLL_TIMING = f"""
SELECT source,
       CASE WHEN paid.uid IS NULL THEN 'never paid'
            WHEN start_date IS NULL THEN 'undated'
            WHEN coalesce(end_date, start_date) < first_payment THEN 'before'
            WHEN start_date > last_payment THEN 'after'
            ELSE 'during' END AS timing,
       count(*) AS n_signals, count(DISTINCT signal.uid) AS n_people
FROM ({SERVICE_SIGNALS}) signal LEFT JOIN ({PAYROLL_TENURE}) paid ON signal.uid = paid.uid
GROUP BY ALL
"""


def _code_format_sql(column: str) -> str:
    code = f"rtrim({column}, ' ')"
    return f"""CASE WHEN regexp_full_match({code}, '[0-9]{{1,6}}') THEN length({code}) || '-digit'
                    WHEN {code} <> '' THEN 'malformed' END"""


SIGNAL_CLASSIFICATION_ERAS = f"""
WITH coded AS (
    SELECT uid, dataset, response_date AS day, {_code_format_sql("occupation_code")} AS classification
    FROM survey_responses
    WHERE dataset IN ('census_2013', 'census_2018', 'labour', 'social', 'social_2021')
    UNION ALL
    SELECT uid, dataset, response_date, 'old ' || {_code_format_sql("old_occupation_code")}
    FROM survey_responses
    WHERE dataset IN ('census_2013', 'census_2018', 'labour', 'social', 'social_2021')
    UNION ALL
    SELECT uid, dataset, event_date, {_code_format_sql("occupation_code")}
    FROM agency_records WHERE dataset IN ('border', 'hospital')
    UNION ALL
    SELECT uid, dataset, decided, form
    FROM (SELECT DISTINCT uid, dataset, application_uid,
                 'scheme ' || coalesce(scheme_code::VARCHAR, 'unknown') || ' '
                 || {_code_format_sql("occupation_code")} AS form
          FROM agency_records WHERE dataset = 'visa_occupation')
    LEFT JOIN (SELECT uid, application_uid, min(event_date) AS decided FROM agency_records
               WHERE dataset = 'visa_decision' GROUP BY ALL) USING (uid, application_uid)
)
SELECT source, classification, min(coalesce(census_day, day)) AS first_used,
       max(coalesce(census_day, day)) AS last_used, count(*) AS n_records,
       count(DISTINCT uid) AS n_people
FROM coded
JOIN (VALUES ('census_2013', 'CEN13', DATE '2013-03-05'),
             ('census_2018', 'CEN18', DATE '2018-03-06'), ('labour', 'HLFS', NULL),
             ('social', 'GSS18', NULL), ('social_2021', 'GSS18', NULL), ('border', 'Cust', NULL),
             ('hospital', 'HOSP', NULL), ('visa_occupation', 'IMMIG', NULL)
     ) AS sources(dataset, source, census_day) USING (dataset)
WHERE classification IS NOT NULL
GROUP BY ALL
"""

SERVICE_EXIT_BOUNDS = f"""
WITH occupations AS (FROM ({SERVICE_SIGNALS}) WHERE occ_flag = 1),
paid AS (SELECT uid, max(period_date) AS last_payment FROM ({DEFENCE_PAYMENTS}) GROUP BY uid),
stated AS (
    SELECT uid, max(start_date) AS last_stated FROM occupations
    WHERE source IN ('CEN13', 'CEN18', 'HLFS', 'GSS18', 'ACC', 'Cust', 'IMMIG')
       OR source IN ('BIR', 'MAR', 'CIV') AND ex_service = 0
    GROUP BY uid
), people AS (
    SELECT uid, last_stated, coalesce(last_payment, last_stated) AS last_seen_serving
    FROM (SELECT uid FROM occupations UNION SELECT uid FROM paid
          UNION SELECT uid FROM ({PENSION_PAYMENTS}))
    LEFT JOIN paid USING (uid) LEFT JOIN stated USING (uid)
), outside AS (
    SELECT uid, coalesce(end_date, start_date) AS day FROM occupations WHERE ex_service = 1
    UNION SELECT uid, start_date FROM ({PENSION_PAYMENTS})
    UNION SELECT uid, end_date FROM ({LIFE_EVENT_PARTIES}) WHERE party = 'deceased'
    UNION SELECT uid, last_day(last_payment + INTERVAL 1 MONTH) FROM paid
          WHERE last_day(last_payment) < (SELECT max(last_payment) FROM paid)
)
SELECT uid, last_seen_serving,
       min(day) FILTER (day >= last_seen_serving OR last_seen_serving IS NULL) AS first_seen_out,
       if(min(day) < last_seen_serving OR last_stated > first_seen_out, 1, 0) AS conflicting
FROM people LEFT JOIN outside USING (uid)
GROUP BY uid, last_seen_serving, last_stated
"""

COHORT_DEMOGRAPHIC_TABLES = f"""
WITH cohort AS ({SERVICE_COHORT}), former AS (
    SELECT uid, 2019 AS ref_year FROM cohort WHERE former_1_year_2019 = 1
    UNION ALL SELECT uid, 2021 FROM cohort WHERE former_1_year_2021 = 1
), residents AS (
    SELECT DISTINCT uid, ref_year FROM former JOIN ({RESIDENT_SPELLS}) USING (uid)
    WHERE year(start_date) <= ref_year AND year(end_date) >= ref_year
)
SELECT *, count(*) AS n
FROM (SELECT ref_year, {demographic_cells_sql("ref_year")}
      FROM residents JOIN person_details USING (uid))
GROUP BY ALL
"""
