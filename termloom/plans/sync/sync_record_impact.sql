-- uses: concept_sync, relationship_rebuild
WITH earlier AS (
    SELECT DISTINCT vocabulary_id, concept_code, concept_id_2, true AS was
    FROM concept JOIN concept_relationship e ON concept_id_1 = concept_id
    WHERE relationship_id = 'Maps to' AND e.invalid_reason IS NULL),
later AS (
    SELECT DISTINCT vocabulary_id, concept_code, concept_id_2, true AS will_be
    FROM concept_sync JOIN relationship_rebuild e ON concept_id_1 = concept_id
    WHERE relationship_id = 'Maps to' AND e.invalid_reason IS NULL),
codes AS (
    SELECT vocabulary_id AS source_vocabulary_id, concept_code AS source_code,
           count(*) FILTER (will_be IS NULL) AS targets_lost,
           count(*) FILTER (was IS NULL) AS targets_gained,
           count(*) FILTER (was AND will_be) AS targets_kept
    FROM earlier FULL JOIN later USING (vocabulary_id, concept_code, concept_id_2)
    GROUP BY ALL)
SELECT codes.*, count(*) AS record_count, count(DISTINCT person_id) AS person_count
FROM codes JOIN source_records USING (source_vocabulary_id, source_code)
WHERE targets_lost > 0 OR targets_gained > 0
GROUP BY ALL
