-- The distinct codes and targets of the mappings that map to something.
SELECT DISTINCT source_vocabulary_id, source_code, target_concept_id
FROM source_to_concept_map
WHERE source_code IS NOT NULL AND target_concept_id <> 0
