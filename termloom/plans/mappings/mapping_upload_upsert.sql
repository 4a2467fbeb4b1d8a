-- uses: mapping_upload_load
WITH uploaded AS (
    SELECT DISTINCT source_code, source_vocabulary_id, source_code_description, target_concept_id, upload_id
    FROM mapping_upload_load JOIN mapping_upload_lines USING (upload_id, line_number)
    WHERE status = 'ok'
    QUALIFY upload_id = first_value(upload_id) OVER (
        PARTITION BY source_vocabulary_id, source_code ORDER BY uploaded_at DESC, upload_id DESC))
SELECT * FROM uploaded
UNION ALL
SELECT *, NULL FROM source_to_concept_map ANTI JOIN uploaded USING (source_vocabulary_id, source_code)
