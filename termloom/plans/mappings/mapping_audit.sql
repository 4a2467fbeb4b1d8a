WITH counted AS (
    SELECT DISTINCT *,
           count(*) OVER (PARTITION BY source_vocabulary_id, source_code, source_code_description, target_concept_id)
               AS row_count,
           count(DISTINCT target_concept_id) OVER code AS targets,
           count(DISTINCT source_code_description) OVER code AS descriptions
    FROM source_to_concept_map
    WINDOW code AS (PARTITION BY source_vocabulary_id, source_code))
SELECT *
FROM (SELECT source_code, source_vocabulary_id, source_code_description, target_concept_id,
             unnest([CASE WHEN source_code IS NULL THEN 'null_code' END,
                     CASE WHEN source_code_description IS NULL THEN 'null_description' END,
                     CASE WHEN row_count > 1 THEN 'repeated_row' END,
                     CASE WHEN source_code IS NOT NULL AND targets > 1 THEN 'several_targets' END,
                     CASE WHEN source_code IS NOT NULL AND descriptions > 1 THEN 'several_descriptions' END,
                     CASE WHEN source_vocabulary_id NOT LIKE 'CH_%' THEN 'outside_prefix' END,
                     CASE WHEN concept_id IS NULL THEN 'missing_target'
                          WHEN standard_concept IS DISTINCT FROM 'S' THEN 'non_standard_target' END,
                     CASE WHEN vocabulary_id LIKE 'CH_%' THEN 'owned_target' END]) AS finding,
             row_count
      FROM counted LEFT JOIN concept ON concept_id = target_concept_id)
WHERE finding IS NOT NULL
