"""DuckDB SQL queries for awards and highest qualifications."""

from cohortkit.plans.service.sql import PAYROLL_TENURE
from cohortkit.plans.sql import QUARTER_END, cast_integer_sql

CENSUS_AWARDS = """
SELECT uid, NULL::INT AS provider_code,
       if(dataset = 'census_2013', DATE '2013-03-05', DATE '2018-03-06') AS event_date,
       coalesce(nullif(try_cast(highest_qual_code AS INT), 11), -1) AS qualification_level,
       'cen' || right(dataset, 4) AS source
FROM survey_responses
WHERE dataset IN ('census_2013', 'census_2018') AND uid IS NOT NULL
  AND regexp_full_match(highest_qual_code, '(0[1-9]|10|11) *')
"""

PROVIDER_AWARDS = f"""
WITH education AS (
    SELECT * REPLACE ({cast_integer_sql("provider_code")} AS provider_code),
           if(award_year BETWEEN 1 AND 9999, make_date(award_year, 12, 1), NULL) AS december
    FROM education_records
)
SELECT uid, provider_code, december AS event_date, level_code AS qualification_level,
       if(dataset = 'school', 'second', dataset) AS source
FROM education WHERE dataset IN ('school', 'tertiary') AND level_code BETWEEN 1 AND 10
UNION ALL
SELECT uid, provider_code, december, level, 'leavers'
FROM education
JOIN (VALUES (1, [13, 14, 15, 16, 17, 60, 70, 80, 90]), (2, [4, 24, 25, 26, 27, 61, 71, 81, 91]),
             (3, [33, 34, 35, 36, 37, 40, 62, 72, 82, 92]), (4, [43])
     ) AS attainment(level, codes) ON list_contains(codes, attain_code)
WHERE dataset = 'leaver' AND lower(rtrim(eligibility, ' ')) = 'domestic'
  AND year_level BETWEEN 12 AND 16
UNION ALL
SELECT uid, provider_code, end_date, right(counter, 1)::INT, dataset
FROM (UNPIVOT education ON COLUMNS('awarded_') INTO NAME counter VALUE n)
WHERE dataset = 'industry' AND end_date IS NOT NULL AND n > 0
"""

QUALIFICATION_AWARDS = f"({CENSUS_AWARDS}) UNION ALL ({PROVIDER_AWARDS})"


def _highest_level_spells_sql(start_expr: str) -> str:
    return f"""
    WITH held AS (
        SELECT uid, {start_expr} AS day,
               max(qualification_level) OVER (PARTITION BY uid ORDER BY {start_expr}) AS level
        FROM ({QUALIFICATION_AWARDS}) WHERE event_date IS NOT NULL
    )
    SELECT uid, level AS qualification_level, min(day) AS start_date,
           coalesce(lead(min(day)) OVER (PARTITION BY uid ORDER BY level) - 1, DATE '9999-12-31')
               AS end_date
    FROM held GROUP BY uid, level
    """


HIGHEST_QUALIFICATION_SPELLS = _highest_level_spells_sql("event_date")

QUALIFICATION_QUARTER_SPELLS = _highest_level_spells_sql(
    "date_trunc('quarter', event_date)::DATE"
)

_AWARDS_BY_QUARTER_END = f"""
SELECT q.*, provider_code, qualification_level
FROM person_quarters q
LEFT JOIN ({QUALIFICATION_AWARDS}) a ON q.uid = a.uid AND event_date <= {QUARTER_END}
"""

QUALIFICATION_PROVIDER_ENTITIES = f"""
SELECT DISTINCT uid, provider_code AS entity_1, quarter_start FROM ({_AWARDS_BY_QUARTER_END})
QUALIFY qualification_level = max(qualification_level) OVER (PARTITION BY uid, quarter_start)
"""

MASTER_WITH_BANDS = f"""
SELECT uid, quarter_start, region_code, deprivation_decile,
       (max(qualification_level) BETWEEN 1 AND 3)::SMALLINT AS qual_level__1_3,
       (max(qualification_level) BETWEEN 4 AND 6)::SMALLINT AS qual_level__4_6,
       (max(qualification_level) BETWEEN 7 AND 10)::SMALLINT AS qual_level__7_10
FROM ({_AWARDS_BY_QUARTER_END}) GROUP BY ALL
"""

CENSUS_AWARD_PROXY_DATES = f"""
SELECT uid, source, qualification_level, least(census_day, left_school) AS event_date,
       if(left_school < census_day, 1, 0) AS dated_by_age
FROM (SELECT *, event_date AS census_day,
             if(birth_year BETWEEN 1 AND 9000 AND qualification_level IN (1, 2, 3),
                make_date(birth_year::BIGINT + 18, 12, 1), NULL) AS left_school
      FROM ({CENSUS_AWARDS}) LEFT JOIN person_details USING (uid))
"""

AWARDS_BY_YEAR = f"""
SELECT year(event_date)::INT AS award_year, source, qualification_level, count(*) AS n_awards,
       count(DISTINCT uid) AS n_people, count(DISTINCT provider_code) AS n_providers
FROM ({PROVIDER_AWARDS}) GROUP BY ALL
"""

QUALIFICATION_OVER_SERVICE = f"""
SELECT uid, first_payment, last_payment,
       max(qualification_level) FILTER (event_date <= first_payment) AS level_at_entry,
       max(qualification_level) FILTER (event_date <= last_payment) AS level_at_exit,
       max(qualification_level) FILTER (event_date IS NOT NULL) AS level_now
FROM ({PAYROLL_TENURE}) LEFT JOIN ({QUALIFICATION_AWARDS}) USING (uid)
GROUP BY ALL
"""
