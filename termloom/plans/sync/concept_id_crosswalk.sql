-- uses: concept_stale, concept_sync
SELECT o.concept_id AS old_concept_id, o.vocabulary_id, o.concept_code, o.concept_name AS old_name,
       n.concept_id AS new_concept_id, n.concept_name AS new_name
FROM concept_stale o
LEFT JOIN concept_sync n USING (vocabulary_id, concept_code)
QUALIFY row_number() OVER (PARTITION BY o.concept_id ORDER BY n.concept_id) = 1
