"""Reference DuckDB SQL implementations of some of the text queries."""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), covered AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM windows WHERE phrase NOTNULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦]\s'))) AS n_bullets,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')))
               AS n_dots,
           length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM split LEFT JOIN repeats USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
              + 2 * (100 * n_repeat_words > 50 * n_words)::INT
              + 4 * (n_words > 100000)::INT
              + 8 * (word_chars < 3 * n_words)::INT
              + 16 * (word_chars > 10 * n_words)::INT
              + 32 * (100 * n_symbols > 10 * n_words)::INT
              + 64 * (100 * n_dup_lines > 30 * n_lines)::INT
              + 128 * (100 * n_bullets > 90 * n_lines)::INT
              + 256 * (100 * n_dots > 30 * n_lines)::INT
              + 512 * (100 * n_letters < 60 * word_chars)::INT
              + 1024 * (100 * n_capitals > 50 * n_letters)::INT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       (failures & 3) != 0 AS base_failed,
       failures IN (0, 4, 64, 128, 256) AS kept,
       failures, 2 AS policy_version
FROM ledger
"""
