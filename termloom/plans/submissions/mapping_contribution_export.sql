-- uses: standard_mappings
WITH offered AS (
    SELECT DISTINCT trim(source_code_description, ' ' || chr(9) || chr(10) || chr(13)) AS source_value,
           target_concept_id AS concept_id, source_vocabulary_id, source_code
    FROM standard_mappings)
SELECT source_value, concept_id,
       count(DISTINCT (source_vocabulary_id, source_code)) FILTER (source_code IS NOT NULL) AS code_count,
       count(record_id) AS usage_count
FROM offered LEFT JOIN source_records USING (source_vocabulary_id, source_code)
WHERE source_value <> ''
GROUP BY 1, 2
