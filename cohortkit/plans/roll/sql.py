"""Reference DuckDB SQL for roll profiling, linkage and recall, enumerating every candidate."""

from cohortkit.plans.roll.linkage import PARTNER_COUNT_COLUMNS
from cohortkit.plans.roll.profile import ID_COLUMNS
from cohortkit.plans.service.sql import COHORT_SOURCE_LABELS, EVIDENCE, SERVICE_COHORT
from cohortkit.plans.sql import RESIDENTS_2021, demographic_cells_sql

DISTINCT_ROLL = "SELECT DISTINCT * FROM service_roll"

ROLL_PROFILE = f"""
SELECT 'Count of rows' AS label, count(*) AS n FROM service_roll
UNION ALL
SELECT 'Count of distinct rows', count(*) FROM ({DISTINCT_ROLL})
UNION ALL
SELECT wording, count(carried)
FROM (VALUES ('Rows identified only by swn', 'swn'),
             ('Rows identified only by msd', 'msd'),
             ('Rows identified only by moh', 'moh'),
             ('Rows identified by swn and msd', 'swn msd'),
             ('Rows identified by swn and moh', 'swn moh'),
             ('Rows identified by msd and moh', 'msd moh'),
             ('Rows identified by all three', 'swn msd moh')) AS t(wording, ids)
LEFT JOIN (SELECT concat_ws(' ', if(swn_nbr IS NULL, NULL, 'swn'), if(msd_uid IS NULL, NULL, 'msd'),
                            if(moh_uid IS NULL, NULL, 'moh')) AS carried
           FROM ({DISTINCT_ROLL})) ON carried = ids
GROUP BY wording
ORDER BY n DESC
"""

ROLL_DUPLICATE_ROWS = """
SELECT *, count(*) OVER (PARTITION BY moh_uid, msd_uid, swn_nbr) AS n_copies
FROM service_roll QUALIFY n_copies > 1
"""

ROLL_CONFLICTING_IDS = " UNION ALL ".join(f"""
    SELECT '{id_type}' AS id_type, {column} AS id_value, count(DISTINCT moh_uid) AS n_moh,
           count(DISTINCT msd_uid) AS n_msd, count(DISTINCT swn_nbr) AS n_swn
    FROM service_roll WHERE {column} IS NOT NULL
    GROUP BY {column} HAVING greatest(n_moh, n_msd, n_swn) > 1
    """ for id_type, column in ID_COLUMNS.items())


def _crosswalk_join_sql(alias: str, dataset: str, join_key: str) -> str:
    return f"""
    LEFT JOIN id_crosswalk {alias}
           ON {alias}.dataset = '{dataset}' AND {alias}.{join_key} = r.{join_key}
    """


def _route_agreement_sql(
    check_name: str, joins: str, only_a_label: str, only_b_label: str
) -> str:
    return f"""
    SELECT '{check_name}' AS check_name,
           CASE WHEN a.uid = b.uid THEN 'Match' WHEN a.uid <> b.uid THEN 'Different'
                WHEN a.uid IS NOT NULL THEN '{only_a_label}' WHEN b.uid IS NOT NULL THEN '{only_b_label}'
                ELSE 'Both null' END AS outcome,
           count(DISTINCT r.msd_uid) AS n
    FROM ({DISTINCT_ROLL}) r {joins} GROUP BY ALL
    """


ROLL_CROSSWALK_AGREEMENT = " UNION ALL ".join(
    [
        _route_agreement_sql(
            "concordance_vs_swn",
            _crosswalk_join_sql("a", "concordance", "msd_uid")
            + _crosswalk_join_sql("b", "swn", "msd_uid"),
            "Only security concordance table",
            "Only msd_swn table",
        ),
        _route_agreement_sql(
            "msd_vs_swn",
            _crosswalk_join_sql("a", "swn", "msd_uid")
            + _crosswalk_join_sql("b", "swn", "swn_nbr"),
            "Only msd_uid matches",
            "Only swn_nbr matches",
        ),
    ]
)

_MATCHED_ROWS = f"""
SELECT r.*, a.uid AS uid_moh, b.uid AS uid_msd, c.uid AS uid_swn
FROM roll_rows r
{_crosswalk_join_sql("a", "concordance", "moh_uid")}
{_crosswalk_join_sql("b", "concordance", "msd_uid")}
{_crosswalk_join_sql("c", "swn", "swn_nbr")}
"""

_PARTNER_COUNTS = ", ".join(
    f"""count(DISTINCT {ID_COLUMNS[to_type]}) FILTER ({ID_COLUMNS[from_type]} IS NOT NULL)
        OVER (PARTITION BY {ID_COLUMNS[from_type]}) AS {from_type}_to_{to_type}"""
    for from_type, to_type in (name.split("_to_") for name in PARTNER_COUNT_COLUMNS)
)

ROLL_LINK_CHECKS = f"""
WITH roll_rows AS (
    SELECT *, (greatest({", ".join(PARTNER_COUNT_COLUMNS)}) > 1)::INT AS bad_id_flag
    FROM (SELECT *, {_PARTNER_COUNTS} FROM ({DISTINCT_ROLL}))
)
SELECT *, list_count([moh_uid, msd_uid, swn_nbr])::INT AS n_agency_ids,
       (n_agency_ids - list_count([uid_moh, uid_msd, uid_swn]))::INT AS n_failures_to_link,
       n_agency_ids - n_failures_to_link AS n_linked_uids,
       list_unique([uid_moh, uid_msd, uid_swn])::INT AS n_distinct_uids
FROM ({_MATCHED_ROWS})
"""

_ACCEPT_CONDITION = "n_distinct_uids = 1 AND (bad_id_flag = 0 OR n_linked_uids = 3)"

ROLL_LINK_SUMMARY = f"""
SELECT bad_id_flag, n_agency_ids, n_failures_to_link, n_linked_uids, n_distinct_uids,
       count(*) AS n, ({_ACCEPT_CONDITION})::INT AS accepted
FROM ({ROLL_LINK_CHECKS}) GROUP BY ALL
ORDER BY bad_id_flag, n_distinct_uids, n_agency_ids DESC, n DESC
"""

ROLL_LINKS = f"""
SELECT greatest(uid_moh, uid_msd, uid_swn) AS uid,
       printf('%d agency ids - %s - all uids agree%s', n_agency_ids,
              if(n_failures_to_link > 0, 'one or more failures to link', 'all linked'),
              repeat(' - id duplicated elsewhere', bad_id_flag)) AS match_quality
FROM ({ROLL_LINK_CHECKS}) WHERE {_ACCEPT_CONDITION}
"""

ROLL_DISAGREEMENT_RESOLUTION = f"""
WITH roll_rows AS ({DISTINCT_ROLL}), named AS (
    SELECT DISTINCT moh_uid, msd_uid, swn_nbr, unnest([uid_moh, uid_msd, uid_swn]) AS person
    FROM ({_MATCHED_ROWS})
), screened AS (
    SELECT named.*, if(birth_year > 1973, NULL, person) AS plausible
    FROM named LEFT JOIN person_details ON person = uid
)
SELECT moh_uid, msd_uid, swn_nbr, count(person)::INT AS n_candidates,
       count(plausible)::INT AS n_plausible, if(count(plausible) = 1, max(plausible), NULL) AS uid
FROM screened GROUP BY ALL HAVING count(person) > 1
"""

ROLL_COHORT_FLAGS = f"""
SELECT link.uid, (link.uid IN ({RESIDENTS_2021}))::INT AS res_pop_2021, spine_ind,
       (cohort.uid IS NOT NULL)::INT AS identified,
       coalesce(cohort.former_1_year_2021, 0) AS former_1_year_2021
FROM ({ROLL_LINKS}) link
LEFT JOIN person_details person ON person.uid = link.uid
LEFT JOIN ({SERVICE_COHORT}) cohort ON cohort.uid = link.uid
"""

ROLL_SUMMARY_TABLES = f"""
WITH members AS (
    SELECT * FROM ({ROLL_COHORT_FLAGS})
    LEFT JOIN (SELECT * EXCLUDE spine_ind FROM person_details) USING (uid)
    LEFT JOIN ({COHORT_SOURCE_LABELS}) USING (uid)
), cells AS (
    SELECT uid, res_pop_2021, {demographic_cells_sql("2021")} FROM members WHERE res_pop_2021 = 1
    UNION ALL
    SELECT uid, 1, 'Source', sources FROM members WHERE res_pop_2021 = 1
    UNION ALL
    SELECT uid, res_pop_2021, 'identified and former_1_year_2021',
           identified || '-' || former_1_year_2021
    FROM members
    UNION ALL
    SELECT uid, res_pop_2021, 'population definition',
           if(res_pop_2021 = 1, 'In population',
              if(spine_ind = 0, 'Not on spine', 'Not in population'))
    FROM members
)
SELECT res_pop_2021, col1, val1, count(DISTINCT uid) AS n FROM cells GROUP BY ALL
"""

ROLL_RECALL_BY_SOURCE = f"""
WITH members AS (SELECT DISTINCT uid FROM ({ROLL_LINKS})), found AS (
    SELECT source, uid IN (FROM members) AS on_roll, count(*) OVER (PARTITION BY uid) AS n_sources
    FROM (SELECT DISTINCT uid, source FROM ({EVIDENCE}))
)
SELECT source, count(*) AS n_found, count(*) FILTER (on_roll) AS n_on_roll,
       count(*) FILTER (on_roll AND n_sources = 1) AS n_sole,
       n_on_roll / nullif((SELECT count(*) FROM members), 0) AS recall
FROM found GROUP BY source
"""

ROLL_RECALL_BY_THRESHOLD = f"""
WITH members AS (SELECT DISTINCT uid FROM ({ROLL_LINKS})), found AS (
    SELECT uid IN (FROM members) AS on_roll, row_number() OVER (PARTITION BY uid) AS nth_source
    FROM (SELECT DISTINCT uid, source FROM ({EVIDENCE}))
)
SELECT nth_source::INT AS min_sources, count(*) AS n_found, count(*) FILTER (on_roll) AS n_on_roll,
       n_on_roll / nullif((SELECT count(*) FROM members), 0) AS recall
FROM found GROUP BY nth_source
"""
