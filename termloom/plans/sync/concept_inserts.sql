-- uses: next_concept_id, wanted_concepts
SELECT (SELECT next_id FROM next_concept_id) - 1 + row_number() OVER (
           ORDER BY vocabulary_id, concept_code NULLS FIRST, concept_name NULLS FIRST, target_concept_id) AS concept_id,
       * EXCLUDE (target_concept_id)
FROM wanted_concepts
ANTI JOIN concept_prune USING (vocabulary_id, concept_code, concept_name)
