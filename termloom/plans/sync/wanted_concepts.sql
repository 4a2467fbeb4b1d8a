-- uses: mapping_resolve_targets
-- The concept row, less its id, that each resolved mapping calls for.
SELECT source_code_description AS concept_name, domain_id, source_vocabulary_id AS vocabulary_id, concept_class_id,
       NULL::VARCHAR AS standard_concept, source_code AS concept_code,
       DATE '1970-01-01' AS valid_start_date, DATE '2099-12-31' AS valid_end_date, NULL::VARCHAR AS invalid_reason,
       target_concept_id
FROM mapping_resolve_targets
