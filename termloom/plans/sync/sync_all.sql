-- uses: vocabulary_sync, concept_sync, relationship_rebuild
SELECT c.vocabulary_id, v.vocabulary_version, c.concept_code, c.concept_id, c.domain_id,
       e.concept_id_2 AS target_concept_id
FROM concept_sync c
JOIN relationship_rebuild e ON e.concept_id_1 = c.concept_id AND e.relationship_id = 'Maps to'
JOIN vocabulary_sync v ON v.vocabulary_id = c.vocabulary_id
WHERE c.vocabulary_id LIKE 'CH_%'
