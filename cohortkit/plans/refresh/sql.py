"""Plain DuckDB SQL for the row counts of the ten refreshed tables and the published views."""

from cohortkit.plans.disability import sql as disability
from cohortkit.plans.qualifications import sql as qualifications
from cohortkit.plans.roll import sql as roll
from cohortkit.plans.service import sql as service

STORED_TABLES = {
    "cohort_population": service.SERVICE_COHORT,
    "cohort_2019": f"SELECT * FROM ({service.SERVICE_COHORT}) WHERE former_2019 = 1",
    "pension_ranges": service.PENSION_RECEIPT_RANGES,
    "functional_disability": disability.DISABILITY_RECORDS,
    "functional_disability_spells": disability.DISABILITY_SPELLS,
    "highest_qual": qualifications.HIGHEST_QUALIFICATION_SPELLS,
    "qual_level_ent": qualifications.QUALIFICATION_PROVIDER_ENTITIES,
    "master_table": qualifications.MASTER_WITH_BANDS,
    "roll_clean": roll.ROLL_LINKS,
    "roll_summary": roll.ROLL_SUMMARY_TABLES,
}

TABLE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows,
           {"NULL::BIGINT" if name == "roll_summary" else "count(DISTINCT uid)"} AS n_people
    FROM ({query})
    """ for name, query in STORED_TABLES.items())

VIEW_CONTENTS = f"""
SELECT view_name, level, count(uid) AS n_rows, count(DISTINCT uid) AS n_people,
       count(*) FILTER (ends = DATE '9999-12-31') AS n_open
FROM (SELECT unnest(['disability_hearing', 'disability_seeing', 'disability_walking',
                     'disability_remembering', 'disability_washing', 'disability_communication',
                     'disability_any', 'qualification_quarters']) AS view_name)
LEFT JOIN (SELECT 'disability_' || func_disability_type AS view_name, uid,
                  func_disability_ind AS level, finishdate AS ends
           FROM ({STORED_TABLES["functional_disability_spells"]})
           UNION ALL
           SELECT 'qualification_quarters', uid, qualification_level, end_date
           FROM ({qualifications.QUALIFICATION_QUARTER_SPELLS})) USING (view_name)
GROUP BY ALL
"""
