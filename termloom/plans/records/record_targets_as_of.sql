WITH days AS (SELECT DISTINCT snapshot_date AS day FROM mapping_archive),
held AS (
    SELECT DISTINCT snapshot_date AS day, struct_pack(source_vocabulary_id, source_code, target_concept_id) AS link
    FROM mapping_archive
    WHERE source_code IS NOT NULL AND target_concept_id <> 0),
absent AS (SELECT day, link FROM days, (SELECT DISTINCT link FROM held) EXCEPT SELECT day, link FROM held),
periods AS (
    SELECT day, unnest(link),
           (SELECT min(day) FROM days
            WHERE days.day > ALL (SELECT day FROM absent a WHERE a.link = h.link AND a.day < h.day)) AS valid_from,
           (SELECT min(day) FROM absent a WHERE a.link = h.link AND a.day > h.day) AS valid_to
    FROM held h),
deliveries AS (
    SELECT DISTINCT record_id, loaded_at::DATE AS loaded_on, source_vocabulary_id, source_code,
           (SELECT max(day) FROM days WHERE day <= loaded_at::DATE) AS day
    FROM source_records)
SELECT record_id, loaded_on, source_vocabulary_id, source_code, coalesce(target_concept_id, 0) AS target_concept_id,
       valid_from, valid_to,
       CASE WHEN valid_from IS NOT NULL THEN 'mapped' WHEN day IS NULL THEN 'no_history' ELSE 'unmapped' END AS status
FROM deliveries LEFT JOIN periods USING (day, source_vocabulary_id, source_code)
