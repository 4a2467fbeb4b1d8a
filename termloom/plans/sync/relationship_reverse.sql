-- uses: relationship_forward
SELECT * REPLACE (concept_id_2 AS concept_id_1, concept_id_1 AS concept_id_2, 'Maps from' AS relationship_id)
FROM relationship_forward
