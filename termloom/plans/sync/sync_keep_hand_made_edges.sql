-- uses: concept_id_crosswalk
WITH new_ids AS (
    SELECT concept_id, c.vocabulary_id LIKE 'CH_%' AS is_owned,
           if(old_concept_id IS NULL, concept_id, new_concept_id) AS new_id
    FROM concept c LEFT JOIN concept_id_crosswalk ON old_concept_id = concept_id)
SELECT DISTINCT e.* REPLACE (a.new_id AS concept_id_1, b.new_id AS concept_id_2)
FROM concept_relationship e
JOIN new_ids a ON a.concept_id = e.concept_id_1
JOIN new_ids b ON b.concept_id = e.concept_id_2
WHERE relationship_id NOT IN ('Maps to', 'Maps from', 'Mapped from')
  AND (a.is_owned OR b.is_owned) AND a.new_id IS NOT NULL AND b.new_id IS NOT NULL
