WITH texts AS (
    SELECT doc_id, coalesce('+' || source, '~') AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, host, md5(body) AS content, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, host, body, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE len(line_words) > 0
), frequent AS (
    SELECT host, normalised, true AS goes
    FROM lines JOIN (SELECT host, count(DISTINCT body) AS total FROM texts GROUP BY host) USING (host)
    GROUP BY host, normalised, total
    HAVING count(DISTINCT content) >= 5 AND count(DISTINCT content) > least(100, 0.02 * total)
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(goes) AS lost_lines,
           sum(len(line_words)) FILTER (goes) AS lost
    FROM lines LEFT JOIN frequent USING (host, normalised)
    GROUP BY doc_id
), repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
               unnest([array_to_string(words[place:place + 7], ' ') FOR place IN range(1, len(words) - 6)]) AS phrase
        FROM texts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), by_windows AS (
    SELECT doc_id, count(DISTINCT place) AS repeats
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated_windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND coalesce(n_words - lost >= greatest(10, 0.4 * n_words), true) AS kept,
       coalesce(lost, 0)::BIGINT AS n_removed_words, coalesce(lost_lines, 0) AS n_removed_lines
FROM texts LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id)
