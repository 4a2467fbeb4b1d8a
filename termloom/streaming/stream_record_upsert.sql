-- uses: code_links
SELECT record_id, coalesce(target_concept_id, 0) AS target_concept_id, source_vocabulary_id, source_code, person_id
FROM (FROM source_records
      QUALIFY row_number() OVER (
          PARTITION BY record_id
          ORDER BY loaded_at DESC, source_vocabulary_id DESC NULLS LAST, source_code DESC NULLS LAST,
                   person_id DESC NULLS LAST) = 1)
LEFT JOIN code_links USING (source_vocabulary_id, source_code)
