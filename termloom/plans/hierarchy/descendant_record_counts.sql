-- uses: code_links, concept_ancestors
SELECT ancestor_concept_id AS concept_id,
       count(DISTINCT record_id) FILTER (min_levels = 0) AS own_record_count,
       count(DISTINCT record_id) AS total_record_count,
       count(DISTINCT person_id) AS total_person_count
FROM source_records
JOIN code_links USING (source_vocabulary_id, source_code)
JOIN concept_ancestors ON descendant_concept_id = target_concept_id
GROUP BY 1
