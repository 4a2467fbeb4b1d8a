SELECT *
FROM vocabulary v
WHERE vocabulary_reference IS DISTINCT FROM 'CH generated'
   OR EXISTS (FROM source_to_concept_map m WHERE m.source_vocabulary_id = v.vocabulary_id)
