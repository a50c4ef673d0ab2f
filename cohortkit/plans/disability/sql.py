"""DuckDB SQL queries for functional difficulty levels, records and spells."""

from cohortkit.plans.disability.scales import MEASURES
from cohortkit.plans.sql import QUARTER_END, cast_integer_sql, received_before


def _expand_per_measure(template: str) -> str:
    return ", ".join(template.replace("@", measure) for measure in MEASURES)


COMPLETED_DATE = """
if(regexp_matches(completed_text, '^[0-9]{2}[A-Za-z]{3}[0-9]{2}'),
   try_strptime(completed_text[1:5] || '20' || completed_text[6:7], '%d%b%Y')::DATE, NULL)
"""

_CENSUS_LEVELS = _expand_per_measure(
    f"CASE {cast_integer_sql('dif_@')} WHEN 1 THEN 0 WHEN 2 THEN 1 WHEN 3 THEN 2 WHEN 4 THEN 2 END AS dv_@"
)
_INTERVIEW_LEVELS = _expand_per_measure(
    "CASE rtrim(dif_@, ' ') WHEN '11' THEN 0 WHEN '12' THEN 1 WHEN '13' THEN 2 WHEN '14' THEN 2 END"
)

SURVEY_DIFFICULTY_LEVELS = f"""
SELECT uid, 'CEN2018' AS record_source, DATE '2018-03-05' AS event_date, {_CENSUS_LEVELS}
FROM survey_responses
WHERE dataset = 'census_2018' AND uid IS NOT NULL AND NOT regexp_full_match(age_code, '00[0-4] *')
UNION ALL
SELECT uid, 'GSS', response_date, {_INTERVIEW_LEVELS}
FROM survey_responses WHERE dataset = 'social' AND uid IS NOT NULL
UNION ALL
SELECT link.uid, 'HLFS', response_date, {_INTERVIEW_LEVELS}
FROM survey_responses interview JOIN id_crosswalk link USING (hlfs_uid)
WHERE interview.dataset = 'labour_disability' AND link.dataset = 'concordance'
"""

SUPPORT_NEED_LEVELS = f"""
SELECT link.uid, 'SOCRATES' AS record_source, event_date,
       if(need_code IN (1003, 1004), 2, NULL) AS dv_hearing,
       if(need_code IN (1001, 1002), 2, NULL) AS dv_seeing,
       if(need_code IN (1101, 1102, 1103, 1111), 2, NULL) AS dv_walking,
       if(need_code IN (1201, 1202, 1203, 1208, 1299), 2, NULL) AS dv_remembering,
       if(need_code IN (1402, 1403, 1404, 1405), 2, NULL) AS dv_washing,
       if(need_code IN (1005, 1006, 1801, 1803), 2, NULL) AS dv_communication
FROM health_assessments line
JOIN (SELECT moh_uid, assessment_id, client_uid, {COMPLETED_DATE} AS event_date
      FROM health_assessments WHERE dataset = 'needs_assessment'
     ) USING (moh_uid, assessment_id, client_uid)
JOIN id_crosswalk link USING (moh_uid)
WHERE line.dataset = 'support_need' AND link.dataset = 'concordance'
"""


def _item_level_sql(column: str, levels: list[int]) -> str:
    """Return SQL that maps an item to its level, using its value as a 0-based index into ``levels``."""
    return f"if({column} >= 0, {levels}[{column}::BIGINT + 1], NULL)"


_MEMORY_ITEMS = (
    "mem_short",
    "mem_procedural",
    "mem_situational",
    "mem_long",
    "mem_intellect",
)
_MOBILITY_ITEMS = ("walking", "stairs_perform", "stairs_capacity")

AGED_CARE_LEVELS = f"""
SELECT uid, 'IRAI' AS record_source, assessment_date AS event_date,
       {_item_level_sql("hearing", [0, 1, 2, 2, 2])} AS dv_hearing,
       {_item_level_sql("vision", [0, 1, 2, 2, 2])} AS dv_seeing,
       greatest({", ".join(_item_level_sql(c, [0, 1, 2, 2, 2, 2, 2]) for c in _MOBILITY_ITEMS)}) AS dv_walking,
       greatest({", ".join(_item_level_sql(c, [0, 2]) for c in _MEMORY_ITEMS)}, {_item_level_sql("distracted", [0, 1, 2])})
           AS dv_remembering,
       {_item_level_sql("bathing", [0, 1, 2, 2, 2, 2, 2])} AS dv_washing,
       {_item_level_sql("comm_scale", [0, 1, 1, 2, 2, 2, 2, 2, 2])} AS dv_communication
FROM health_assessments
WHERE dataset = 'aged_care' AND uid IS NOT NULL AND upper(rtrim(assessment_type, ' ')) <> 'CA'
"""

DISABILITY_RECORDS = f"""
SELECT uid, record_source, event_date, {_expand_per_measure("max(dv_@) AS dv_@")},
       (max(highest) = 2)::INT AS overall_dv_indication, max(highest) AS any_functional_disability
FROM (SELECT *, greatest({_expand_per_measure("dv_@")}) AS highest
      FROM (({SURVEY_DIFFICULTY_LEVELS}) UNION ALL ({SUPPORT_NEED_LEVELS})
            UNION ALL ({AGED_CARE_LEVELS})))
WHERE highest IS NOT NULL
GROUP BY uid, record_source, event_date
"""

DISABILITY_LATEST_RECORD = f"""
SELECT DISTINCT ON (uid) * FROM ({DISABILITY_RECORDS})
ORDER BY uid, event_date DESC NULLS LAST, record_source
"""

_HISTORY_WINDOW = """
(PARTITION BY uid, func_disability_type ORDER BY startdate NULLS FIRST, record_source DESC)
"""

DISABILITY_SPELLS = f"""
SELECT uid, record_source, func_disability_type, func_disability_ind, startdate,
       CASE WHEN lead(1) OVER history IS NULL OR lead(startdate) OVER history = '9999-12-31'
            THEN DATE '9999-12-31' ELSE lead(startdate) OVER history - 1 END AS finishdate
FROM (UNPIVOT (SELECT uid, record_source, event_date AS startdate, {_expand_per_measure("dv_@ AS @")},
                      any_functional_disability AS "any"
               FROM ({DISABILITY_RECORDS}))
      ON {_expand_per_measure("@")}, "any" INTO NAME func_disability_type VALUE func_disability_ind)
WINDOW history AS {_HISTORY_WINDOW}
"""

DISABILITY_SPELLS_CONDENSED = f"""
SELECT uid, record_source, func_disability_type, func_disability_ind,
       first(startdate ORDER BY position) AS startdate,
       last(finishdate ORDER BY position) AS finishdate, count(*) AS n_observations
FROM (SELECT *, position - row_number() OVER (
                    PARTITION BY uid, record_source, func_disability_type, func_disability_ind
                    ORDER BY position) AS run
      FROM (SELECT *, row_number() OVER {_HISTORY_WINDOW} AS position FROM ({DISABILITY_SPELLS})))
GROUP BY uid, record_source, func_disability_type, func_disability_ind, run
"""

_EARLIER_SPELLS = received_before(
    DISABILITY_SPELLS,
    "2019-01-01 00:00:00+00",
    ["survey_responses", "health_assessments"],
)

DISABILITY_SPELL_CHANGES = f"""
SELECT b.*,
       CASE WHEN a.uid IS NULL THEN 'inserted'
            WHEN a.func_disability_ind = b.func_disability_ind
             AND a.finishdate IS NOT DISTINCT FROM b.finishdate THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM ({DISABILITY_SPELLS}) b
LEFT JOIN ({_EARLIER_SPELLS}) a
       ON a.uid = b.uid AND a.record_source = b.record_source
      AND a.func_disability_type = b.func_disability_type
      AND a.startdate IS NOT DISTINCT FROM b.startdate
"""

DISABILITY_BY_QUARTER = f"""
SELECT q.uid, quarter_start,
       {_expand_per_measure("max(func_disability_ind) FILTER (func_disability_type = '@') AS dv_@")},
       max(func_disability_ind) FILTER (func_disability_type = 'any') AS any_functional_disability
FROM person_quarters q
LEFT JOIN ({DISABILITY_SPELLS}) s
       ON q.uid = s.uid AND {QUARTER_END} BETWEEN startdate AND finishdate
GROUP BY q.uid, quarter_start
"""

DISABILITY_TRANSITIONS = f"""
WITH dated AS (
    SELECT *, row_number() OVER {_HISTORY_WINDOW} AS position
    FROM ({DISABILITY_SPELLS}) WHERE startdate IS NOT NULL
)
SELECT func_disability_type, a.record_source AS from_source, a.func_disability_ind AS from_level,
       b.record_source AS to_source, b.func_disability_ind AS to_level, count(*) AS n_pairs,
       count(DISTINCT uid) AS n_people, avg(b.startdate - a.startdate) AS mean_days
FROM dated a JOIN dated b USING (uid, func_disability_type)
WHERE b.position = a.position + 1
GROUP BY ALL
"""
