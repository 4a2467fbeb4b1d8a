-- Each concept id with the distinct standard concepts that one valid edge maps it to.
SELECT DISTINCT concept_id_1 AS from_id, t.concept_id AS to_id, t.domain_id
FROM concept_relationship e
JOIN concept t ON t.concept_id = e.concept_id_2 AND t.standard_concept = 'S'
WHERE relationship_id = 'Maps to' AND e.invalid_reason IS NULL
