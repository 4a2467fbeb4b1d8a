WITH RECURSIVE above (ancestor_concept_id, descendant_concept_id, min_levels)
USING KEY (ancestor_concept_id, descendant_concept_id) AS (
    SELECT concept_id, concept_id, 0 FROM concept
    UNION ALL
    SELECT DISTINCT concept_id_2, a.descendant_concept_id, a.min_levels + 1
    FROM above a
    JOIN concept_relationship e ON concept_id_1 = a.ancestor_concept_id
    JOIN concept ON concept_id = concept_id_2
    WHERE relationship_id = 'Is a' AND e.invalid_reason IS NULL
      AND NOT EXISTS (FROM recurring.above seen
                      WHERE seen.ancestor_concept_id = concept_id_2
                        AND seen.descendant_concept_id = a.descendant_concept_id))
SELECT * FROM above
