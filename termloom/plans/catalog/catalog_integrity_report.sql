SELECT 'vocabulary_repeated_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (copies > 1) AS rows_failed
FROM (SELECT count(*) OVER (PARTITION BY vocabulary_id) AS copies FROM vocabulary)
UNION ALL
SELECT 'concept_unknown_vocabulary', count(*),
       count(*) FILTER (vocabulary_id NOT IN (SELECT vocabulary_id FROM vocabulary))
FROM concept
UNION ALL
SELECT 'concept_missing_field', count(*),
       count(*) FILTER (concept_name || domain_id || concept_class_id || concept_code IS NULL)
FROM concept
UNION ALL
SELECT 'concept_repeated_code', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(concept_code) OVER (PARTITION BY vocabulary_id, concept_code) AS copies FROM concept)
UNION ALL
SELECT 'edge_dangling', count(*), count(*) FILTER (a.concept_id IS NULL OR b.concept_id IS NULL)
FROM concept_relationship
LEFT JOIN concept a ON a.concept_id = concept_id_1
LEFT JOIN concept b ON b.concept_id = concept_id_2
UNION ALL
SELECT 'edge_repeated', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY concept_id_1, concept_id_2, relationship_id) AS copies
      FROM concept_relationship)
UNION ALL
SELECT 'edge_non_standard_target', count(*),
       count(t.concept_id) FILTER (relationship_id = 'Maps to' AND e.invalid_reason IS NULL
                                   AND t.standard_concept IS DISTINCT FROM 'S')
FROM concept_relationship e
LEFT JOIN concept t ON t.concept_id = concept_id_2
UNION ALL
SELECT 'mapping_unknown_vocabulary', count(*),
       count(*) FILTER (source_vocabulary_id NOT IN (SELECT vocabulary_id FROM vocabulary))
FROM source_to_concept_map
UNION ALL
SELECT 'mapping_unknown_target', count(*), count(*) FILTER (concept_id IS NULL)
FROM source_to_concept_map
LEFT JOIN concept ON concept_id = target_concept_id
