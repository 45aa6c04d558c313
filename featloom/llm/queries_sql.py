"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

QUALITY_REPORT = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS content
    FROM placed WINDOW onwards AS (PARTITION BY row_no ORDER BY place)
),
twins AS (
    SELECT row_no, place FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, content) > 1
),
repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS covered FROM twins) GROUP BY row_no
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           concat_ws(',', CASE WHEN n_words < 50 THEN 'short' END,
                          CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repetitive' END,
                          CASE WHEN 100 * n_symbols > 10 * n_words THEN 'cluttered' END) AS failed_rules
    FROM texts LEFT JOIN repeats USING (row_no)
),
hosts AS (
    SELECT host, count_if(failed_rules <> '')::DOUBLE AS failures, count(*)::DOUBLE AS size
    FROM measured WHERE host IS NOT NULL GROUP BY host
),
beta AS (
    SELECT sum(failures) / sum(size) AS mean,
           (sum(failures * failures / size) - sum(size) * mean * mean) / nullif(mean * (1 - mean), 0)
               - (count(*) - 1) AS excess,
           excess / nullif(sum(size) - sum(size * size) / sum(size) - (count(*) - 1), 0) AS correlation,
           greatest(1 / greatest(correlation, 1 / 1001) - 1, 2) AS strength
    FROM hosts
),
rates AS (
    SELECT host, (failures + (SELECT mean * strength FROM beta)) / (size + (SELECT strength FROM beta)) AS rate
    FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, failed_rules,
       failed_rules = '' AND coalesce(rate <= 0.5, true) AS kept, host, rate AS host_failure_rate
FROM measured LEFT JOIN rates USING (host)
"""
