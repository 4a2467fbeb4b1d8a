WITH RECURSIVE walk (ndc11, node) AS (
    SELECT concept_code, concept_id_2
    FROM concept JOIN concept_relationship e ON concept_id_1 = concept_id
    WHERE vocabulary_id = 'NDC' AND relationship_id = 'Maps to' AND e.invalid_reason IS NULL
    UNION
    SELECT ndc11, concept_id_2
    FROM walk JOIN concept_relationship ON concept_id_1 = node
    WHERE relationship_id = 'Is a' AND invalid_reason IS NULL)
SELECT ndc11, node AS ingredient_concept_id
FROM walk JOIN concept ON concept_id = node AND concept_class_id = 'Ingredient'
