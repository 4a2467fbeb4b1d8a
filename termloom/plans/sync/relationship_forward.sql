-- uses: concept_sync
SELECT c.concept_id AS concept_id_1, m.target_concept_id AS concept_id_2, 'Maps to' AS relationship_id,
       DATE '1970-01-01' AS valid_start_date, DATE '2099-12-31' AS valid_end_date, NULL::VARCHAR AS invalid_reason
FROM concept_sync c
JOIN source_to_concept_map m ON m.source_vocabulary_id = c.vocabulary_id AND m.source_code = c.concept_code
WHERE m.target_concept_id IS NOT NULL
