-- uses: relationship_forward, relationship_reverse
SELECT e.*
FROM concept_relationship e
JOIN concept_sync a ON a.concept_id = e.concept_id_1
JOIN concept_sync b ON b.concept_id = e.concept_id_2
WHERE a.vocabulary_id NOT LIKE 'CH_%' AND b.vocabulary_id NOT LIKE 'CH_%'
UNION ALL SELECT * FROM relationship_forward
UNION ALL SELECT * FROM relationship_reverse
