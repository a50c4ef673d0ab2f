"""DuckDB SQL queries for the analysis table and the outcome comparisons."""

from cohortkit.plans.disability.sql import DISABILITY_RECORDS, DISABILITY_SPELLS
from cohortkit.plans.qualifications.sql import (
    HIGHEST_QUALIFICATION_SPELLS,
    MASTER_WITH_BANDS,
    QUALIFICATION_AWARDS,
    QUALIFICATION_PROVIDER_ENTITIES,
)
from cohortkit.plans.roll.sql import ROLL_SUMMARY_TABLES
from cohortkit.plans.service.sql import (
    COHORT_DEMOGRAPHIC_TABLES,
    COHORT_FIRST_IDENTIFICATION,
    LIFE_EVENT_PARTIES,
    PAYROLL_SERVICE_SPELLS,
    PAYROLL_TENURE,
    SERVICE_COHORT,
)
from cohortkit.plans.sql import (
    PAYROLL_DAYS,
    QUARTER_END,
    RESIDENT_SPELLS,
    RESIDENTS_2021,
)

_COHORT_GROUP = f"""
if(uid IN (SELECT uid FROM ({SERVICE_COHORT}) WHERE former_1_year_2021 = 1), 'former', 'other')
"""

DISABILITY_COHORT_COMPARISON = f"""
WITH latest AS (
    SELECT uid, first(overall_dv_indication ORDER BY event_date DESC, record_source) AS disabled
    FROM ({DISABILITY_RECORDS}) WHERE year(event_date) <= 2021 GROUP BY uid
), counted AS (
    SELECT {_COHORT_GROUP} AS cohort_group, if(birth_year <= 1956, '65+', 'under 65') AS age_band,
           disabled, avg(disabled) OVER (PARTITION BY birth_year) AS expected
    FROM person_details JOIN latest USING (uid)
    WHERE birth_year IS NOT NULL AND uid IN ({RESIDENTS_2021})
)
SELECT cohort_group, age_band, count(*) AS n_people, sum(disabled)::BIGINT AS n_disabled,
       avg(disabled) AS disabled_rate, avg(expected) AS expected_rate
FROM counted GROUP BY ALL
"""

QUALIFICATION_COHORT_COMPARISON = f"""
WITH banded AS (
    SELECT uid, quarter_start, {_COHORT_GROUP} AS cohort_group,
           CASE WHEN qual_level__1_3 = 1 THEN '1-3' WHEN qual_level__4_6 = 1 THEN '4-6'
                WHEN qual_level__7_10 = 1 THEN '7-10' WHEN qual_level__1_3 = 0 THEN 'overseas'
                ELSE 'none' END AS band
    FROM ({MASTER_WITH_BANDS})
)
SELECT quarter_start, cohort_group, band, count(DISTINCT uid) AS n_people,
       n_people / sum(n_people) OVER (PARTITION BY quarter_start, cohort_group) AS people_share,
       count(DISTINCT entity_1) AS n_providers
FROM banded LEFT JOIN ({QUALIFICATION_PROVIDER_ENTITIES}) USING (uid, quarter_start)
GROUP BY quarter_start, cohort_group, band
"""

REPORT_CELLS = f"""
SELECT * EXCLUDE n_providers,
       CASE WHEN n < 6 THEN 'few people' WHEN n_providers = 1 THEN 'one provider' END AS suppression
FROM (SELECT 'cohort_demographic_tables' AS report, ref_year::VARCHAR AS section, col1, val1, n,
             NULL AS n_providers
      FROM ({COHORT_DEMOGRAPHIC_TABLES})
      UNION ALL
      SELECT 'roll_summary_report', res_pop_2021::VARCHAR, col1, val1, n, NULL
      FROM ({ROLL_SUMMARY_TABLES})
      UNION ALL
      SELECT 'qualification_cohort_comparison', quarter_start::VARCHAR, cohort_group, band,
             n_people, n_providers
      FROM ({QUALIFICATION_COHORT_COMPARISON}))
"""

ANALYSIS_TABLE = f"""
WITH quarters AS (SELECT *, {QUARTER_END} AS day FROM person_quarters)
SELECT q.uid, quarter_start, (cohort.uid IS NOT NULL)::INT AS identified,
       coalesce(cohort.former_1_year_2021, 0) AS former_1_year_2021,
       EXISTS (FROM ({RESIDENT_SPELLS}) r
               WHERE r.uid = q.uid AND day BETWEEN r.start_date AND r.end_date)::INT AS resident,
       (SELECT sum(gross)::DECIMAL(22, 2) FROM payroll p
        WHERE p.uid = q.uid AND date_trunc('quarter', period_date) = date_trunc('quarter', day)
       ) AS earnings,
       func_disability_ind AS any_functional_disability, qualification_level
FROM quarters q
LEFT JOIN ({SERVICE_COHORT}) cohort ON cohort.uid = q.uid
LEFT JOIN ({DISABILITY_SPELLS}) d
       ON d.uid = q.uid AND func_disability_type = 'any' AND day BETWEEN startdate AND finishdate
LEFT JOIN ({HIGHEST_QUALIFICATION_SPELLS}) h
       ON h.uid = q.uid AND day BETWEEN h.start_date AND h.end_date
"""

MASTER_TABLE_SUMMARY = f"""
WITH placed AS (
    SELECT * EXCLUDE (region_code, deprivation_decile),
           if(breakdown IN ('region', 'both'), region_code, NULL) AS region_code,
           if(breakdown IN ('deprivation', 'both'), deprivation_decile, NULL) AS deprivation_decile
    FROM (SELECT *, unnest(['total', 'region', 'deprivation', 'both']) AS breakdown
          FROM ({ANALYSIS_TABLE}) JOIN person_quarters USING (uid, quarter_start)
          WHERE resident = 1)
), jobs AS (
    SELECT uid AS worker, date_trunc('quarter', period_date) AS paid_in,
           list(employer_id) AS employers
    FROM payroll WHERE employer_id IS NOT NULL GROUP BY ALL
)
SELECT quarter_start, former_1_year_2021, breakdown, region_code, deprivation_decile,
       count(*) AS n_people, count(any_functional_disability) AS n_assessed,
       count(*) FILTER (any_functional_disability = 2) AS n_disabled,
       count(*) FILTER (qualification_level BETWEEN 7 AND 10) AS n_degree,
       count(*) FILTER (earnings > 0) AS n_earners,
       avg(earnings) FILTER (earnings > 0) AS mean_earnings,
       median(earnings::DOUBLE) FILTER (earnings > 0) AS median_earnings,
       len(list_distinct(flatten(list(coalesce(employers, []))))) AS n_employers
FROM placed
LEFT JOIN jobs ON worker = if(earnings > 0, uid, NULL)
              AND paid_in = date_trunc('quarter', quarter_start)
GROUP BY ALL
"""


def _days_covered_sql(table: str, start_col: str, condition: str) -> str:
    return f"""
    SELECT uid, year(day) AS ref_year, count(DISTINCT day)::INT AS n
    FROM (SELECT uid, unnest(generate_series(greatest({start_col}, DATE '2019-01-01'),
                                             least(end_date, DATE '2021-12-31'),
                                             INTERVAL 1 DAY)) AS day
          FROM {table} WHERE {condition} AND {start_col} <= end_date)
    GROUP BY ALL
    """


ANNUAL_OUTCOMES = f"""
WITH years(ref_year) AS (VALUES (2019), (2021)), residents AS (
    SELECT DISTINCT ref_year, uid
    FROM ({RESIDENT_SPELLS}) JOIN years ON ref_year BETWEEN year(start_date) AND year(end_date)
), earned AS (
    SELECT uid, year(period_date) AS ref_year, sum(gross) AS total
    FROM payroll WHERE gross > 5 GROUP BY ALL
), assessed AS (
    SELECT uid, ref_year,
           first(overall_dv_indication ORDER BY event_date DESC, record_source) AS disabled
    FROM ({DISABILITY_RECORDS}) JOIN years ON year(event_date) <= ref_year GROUP BY ALL
), awarded AS (
    SELECT uid, ref_year, max(qualification_level) AS qualification_level
    FROM ({QUALIFICATION_AWARDS}) JOIN years ON year(event_date) <= ref_year GROUP BY ALL
)
SELECT ref_year, uid,
       coalesce(if(ref_year = 2019, former_1_year_2019, former_1_year_2021), 0) AS is_former,
       ref_year - birth_year AS age, coalesce(total, 0)::DECIMAL(22, 2) AS earnings,
       coalesce(paid.n, 0) AS benefit_days, coalesce(stayed.n, 0) AS hospital_days, disabled,
       qualification_level
FROM residents
JOIN person_details USING (uid)
LEFT JOIN ({SERVICE_COHORT}) USING (uid)
LEFT JOIN earned USING (uid, ref_year)
LEFT JOIN ({_days_covered_sql("benefit_payments", "start_date", "tier = 1")}) paid USING (uid, ref_year)
LEFT JOIN ({_days_covered_sql("agency_records", "event_date", "dataset = 'hospital'")}) stayed
     USING (uid, ref_year)
LEFT JOIN assessed USING (uid, ref_year)
LEFT JOIN awarded USING (uid, ref_year)
"""

OUTCOMES_BY_DISABILITY_LEVEL = f"""
WITH counted AS (
    SELECT *, avg(earnings) OVER same_age AS usual_earnings,
           avg((benefit_days > 0)::INT) OVER same_age AS usual_rate
    FROM ({ANNUAL_OUTCOMES}) JOIN ({DISABILITY_SPELLS}) USING (uid)
    WHERE age IS NOT NULL AND make_date(ref_year, 12, 31) BETWEEN startdate AND finishdate
    WINDOW same_age AS (PARTITION BY ref_year, func_disability_type, age)
)
SELECT ref_year, func_disability_type, func_disability_ind AS level,
       if(age >= 65, '65+', 'under 65') AS age_band, count(*) AS n_people,
       avg(earnings) AS mean_earnings, avg((benefit_days > 0)::INT) AS benefit_rate,
       avg(usual_earnings) AS expected_earnings, avg(usual_rate) AS expected_benefit_rate
FROM counted GROUP BY ALL
"""

MONTHS_TO_CIVILIAN_JOB = f"""
WITH followed AS (
    SELECT uid, last_payment,
           date_diff('month', last_payment, least(min(start_date), DATE '2022-05-31')) AS last_month
    FROM ({PAYROLL_TENURE})
    LEFT JOIN (FROM ({LIFE_EVENT_PARTIES}) WHERE party = 'deceased') USING (uid)
    WHERE ir_prevemployee = 1 GROUP BY uid, last_payment
), ended AS (
    SELECT uid, min(paid_in) FILTER (paid_in BETWEEN 1 AND last_month) AS hired_in,
           coalesce(hired_in, last_month) AS ends_in
    FROM (SELECT *, date_diff('month', last_payment, period_date) AS paid_in FROM followed
          LEFT JOIN (FROM payroll WHERE gross > 5 AND employer_id <> 7600001) USING (uid))
    WHERE last_month >= 1 GROUP BY uid, last_month
), months AS (
    SELECT ends_in::INT AS month_nbr,
           (sum(count(*)) OVER (ORDER BY ends_in DESC))::BIGINT AS n_at_risk,
           count(hired_in) AS n_hired, count(*) - count(hired_in) AS n_censored
    FROM ended GROUP BY ends_in
)
SELECT *, product(1 - n_hired / n_at_risk) OVER (ORDER BY month_nbr) AS share_not_hired FROM months
"""

MORTALITY_COMPARISON = f"""
WITH residents AS (
    SELECT DISTINCT uid, ref_year::INT AS ref_year
    FROM ({RESIDENT_SPELLS})
    JOIN range(2013, 2022) years(ref_year)
      ON make_date(ref_year, 1, 1) BETWEEN start_date AND end_date
), deaths AS (
    SELECT deceased_uid AS uid, min(event_year) AS death_year FROM life_events
    WHERE dataset = 'death' AND event_year BETWEEN 1 AND 9999 GROUP BY ALL
), counted AS (
    SELECT ref_year, if(death_year = ref_year, 1, 0) AS died,
           if(year(first_date) < ref_year AND coalesce(year(last_payment), 0) < ref_year - 1,
              'former', 'other') AS cohort_group,
           avg(died) OVER (PARTITION BY ref_year, birth_year, sex_code) AS risk
    FROM residents
    JOIN person_details USING (uid)
    LEFT JOIN deaths USING (uid)
    LEFT JOIN ({COHORT_FIRST_IDENTIFICATION}) USING (uid)
    LEFT JOIN ({PAYROLL_TENURE}) USING (uid)
    WHERE birth_year IS NOT NULL AND (death_year IS NULL OR death_year >= ref_year)
)
SELECT ref_year, cohort_group, count(*) AS n_people, sum(died)::BIGINT AS n_deaths,
       sum(risk) AS expected_deaths, sum(died) / nullif(sum(risk), 0) AS mortality_ratio
FROM counted GROUP BY ALL
"""

TIME_AT_RISK = f"""
WITH serving AS MATERIALIZED ({PAYROLL_SERVICE_SPELLS}), days AS (
    SELECT DISTINCT uid, day
    FROM ({COHORT_FIRST_IDENTIFICATION}) JOIN ({RESIDENT_SPELLS}) USING (uid)
    JOIN ({PAYROLL_DAYS}) ON day >= first_date AND day BETWEEN start_date AND end_date
), at_risk AS (
    SELECT d.uid, day, func_disability_ind AS level, stay.uid IS NOT NULL AS admitted
    FROM days d
    ANTI JOIN serving s
         ON s.uid = d.uid AND day <= s.end_date AND (spell_nbr = 1 OR day >= s.start_date)
    ANTI JOIN ({LIFE_EVENT_PARTIES}) p ON p.uid = d.uid AND party = 'deceased' AND day > p.end_date
    LEFT JOIN (FROM ({DISABILITY_SPELLS}) WHERE func_disability_type = 'any') spell
           ON spell.uid = d.uid AND day BETWEEN startdate AND finishdate
    LEFT JOIN (SELECT DISTINCT uid, event_date FROM agency_records WHERE dataset = 'hospital') stay
           ON stay.uid = d.uid AND event_date = day
)
SELECT uid, min(day) AS start_date, max(day) AS end_date, level, count(*)::INT AS n_days,
       count_if(admitted)::INT AS n_admissions
FROM (SELECT *, day - row_number() OVER (PARTITION BY uid, level ORDER BY day)::INT AS run
      FROM at_risk)
GROUP BY uid, level, run
"""

EARNINGS_AFTER_SERVICE = f"""
WITH years AS (
    SELECT uid, year(last_payment)::INT AS exit_year, k::INT AS year_nbr,
           (date_trunc('month', last_payment) + to_months(12 * k - 11))::DATE AS first_day,
           last_day(date_trunc('month', last_payment) + to_months(12 * k)) AS final_day
    FROM ({PAYROLL_TENURE}), range(12) numbers(k)
    WHERE ir_prevemployee = 1 AND first_day >= DATE '2012-01-01' AND final_day <= DATE '2022-05-31'
), followed AS (
    SELECT *,
           (SELECT coalesce(sum(gross), 0)::DOUBLE FROM payroll p
            WHERE p.uid = y.uid AND gross > 5 AND period_date BETWEEN first_day AND final_day
           ) AS earnings,
           EXISTS (FROM benefit_payments b
                   WHERE b.uid = y.uid AND tier = 1 AND start_date <= end_date
                     AND start_date <= final_day AND end_date >= first_day) AS on_benefit
    FROM years y
    WHERE NOT EXISTS (FROM ({LIFE_EVENT_PARTIES}) d
                      WHERE d.uid = y.uid AND party = 'deceased' AND d.start_date <= final_day)
)
SELECT exit_year, year_nbr, count(*) AS n_people, count(*) FILTER (earnings > 0) AS n_earners,
       count(*) FILTER (on_benefit) AS n_on_benefit, avg(earnings) AS mean_earnings,
       median(earnings / in_service) AS median_ratio
FROM followed JOIN (SELECT uid, earnings AS in_service FROM followed WHERE year_nbr = 0) USING (uid)
GROUP BY ALL
"""
