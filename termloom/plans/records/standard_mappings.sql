-- The mappings whose target is a standard concept.
SELECT m.* FROM source_to_concept_map m JOIN concept ON concept_id = target_concept_id AND standard_concept = 'S'
