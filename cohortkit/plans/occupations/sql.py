"""DuckDB SQL queries for free-text occupations."""

OCCUPATION_TEXT_AUDIT = """
SELECT rtrim(occupation_code, ' ') AS occupation_code,
       lower(rtrim(occupation_text, ' ')) AS text_key, count(DISTINCT uid) AS n_people
FROM agency_records WHERE dataset = 'hospital' AND occupation_text ILIKE '%army%'
GROUP BY ALL
"""

MENTIONS = """
SELECT dataset, uid, lower(rtrim(occupation_text, ' ')) AS text_key
FROM (SELECT dataset, uid, occupation_text FROM agency_records WHERE dataset = 'hospital'
      UNION ALL
      SELECT 'registry', unnest([deceased_uid, party1_uid, party2_uid]),
             unnest([deceased_text, party1_text, party2_text])
      FROM life_events)
WHERE text_key <> ''
"""

OCCUPATION_TEXT_WORKLIST = f"""
SELECT dataset, text_key, count(*) AS n_mentions, count(DISTINCT uid) AS n_people
FROM ({MENTIONS}) mention
WHERE NOT EXISTS (FROM occupation_lookup coded
                  WHERE coded.dataset = mention.dataset AND service_related IS NOT NULL
                    AND lower(rtrim(occ_text_raw, ' ')) = text_key)
GROUP BY ALL
"""

FREQUENT_OCCUPATION_TEXTS = f"""
SELECT dataset, text_key, count(*) AS approx_mentions,
       (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS total_mentions
FROM ({MENTIONS}) GROUP BY dataset, text_key
QUALIFY approx_mentions >= 0.002 * total_mentions
"""
