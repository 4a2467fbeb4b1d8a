-- uses: next_concept_id
SELECT *,
       (SELECT next_id FROM next_concept_id) - 1 + row_number() OVER (
           ORDER BY source_vocabulary_id, source_code NULLS FIRST,
                    source_code_description NULLS FIRST, target_concept_id NULLS FIRST) AS concept_id
FROM source_to_concept_map
