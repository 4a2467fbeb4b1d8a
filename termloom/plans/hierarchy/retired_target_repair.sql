WITH RECURSIVE walk (start, node) AS (
    SELECT concept_id, concept_id FROM concept WHERE invalid_reason IS NOT NULL
    UNION
    SELECT start, concept_id_2
    FROM walk
    JOIN concept c ON c.concept_id = node AND c.invalid_reason IS NOT NULL
    JOIN concept_relationship e ON concept_id_1 = node
    WHERE relationship_id = 'Replaced by' AND e.invalid_reason IS NULL),
replacements AS (
    SELECT start, count(*) AS n, min(node) AS replacement
    FROM walk JOIN concept ON concept_id = node AND invalid_reason IS NULL
    GROUP BY start)
SELECT m.*,
       CASE WHEN concept_id IS NULL THEN 'unknown_target'
            WHEN invalid_reason IS NULL THEN 'current'
            WHEN n IS NULL THEN 'no_replacement'
            WHEN n = 1 THEN 'replaced'
            ELSE 'ambiguous' END AS status,
       if(status = 'replaced', replacement, target_concept_id) AS new_target_concept_id
FROM source_to_concept_map m
LEFT JOIN concept ON concept_id = target_concept_id
LEFT JOIN replacements ON start = target_concept_id
