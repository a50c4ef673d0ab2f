"""Reference DuckDB SQL for group voyage companions, using a self-join over all traveller pairs."""

from cohortkit.plans.service.sql import BORDER_JOURNEY_SIGNALS

BORDER_GROUP_COMPANIONS = f"""
WITH trips AS (
    SELECT DISTINCT uid, voyage_id, uid IN (SELECT uid FROM ({BORDER_JOURNEY_SIGNALS})) AS known
    FROM agency_records WHERE dataset = 'border' AND voyage_id IS NOT NULL
), group_voyages AS (
    SELECT voyage_id FROM trips GROUP BY voyage_id
    HAVING count(*) FILTER (known) >= 3 AND 2 * count(*) FILTER (known) >= count(*)
)
SELECT other.uid, count(DISTINCT voyage_id) AS n_voyages,
       count(DISTINCT member.uid) AS n_companions
FROM group_voyages JOIN trips other USING (voyage_id) JOIN trips member USING (voyage_id)
WHERE member.known AND NOT other.known
GROUP BY other.uid
"""
