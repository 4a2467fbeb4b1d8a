SELECT *
FROM concept c
WHERE vocabulary_id LIKE 'CH_%'
  AND NOT EXISTS (FROM source_to_concept_map m
                  WHERE m.source_vocabulary_id = c.vocabulary_id
                    AND m.source_code = c.concept_code
                    AND m.source_code_description = c.concept_name)
