-- uses: code_links
WITH unmapped AS (
    SELECT source_vocabulary_id, source_code, count(*) AS record_count, count(DISTINCT person_id) AS person_count
    FROM source_records ANTI JOIN code_links USING (source_vocabulary_id, source_code)
    WHERE source_vocabulary_id IS NOT NULL AND source_code IS NOT NULL
    GROUP BY ALL)
SELECT source_vocabulary_id, source_code,
       (SELECT min(l.source_code_description) FROM local_codes l
        WHERE l.source_vocabulary_id = u.source_vocabulary_id AND l.source_code = u.source_code)
           AS source_code_description,
       record_count, person_count,
       row_number() OVER by_use AS work_rank,
       sum(record_count) OVER by_use / sum(record_count) OVER () AS cumulative_share
FROM unmapped u
WINDOW by_use AS (ORDER BY record_count DESC, source_vocabulary_id, source_code)
