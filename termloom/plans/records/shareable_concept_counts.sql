-- uses: standard_mappings
SELECT target_concept_id AS concept_id, year(event_at)::INTEGER AS event_year,
       CASE WHEN count(DISTINCT person_id) >= 5 THEN count(DISTINCT record_id) END AS record_count,
       CASE WHEN count(DISTINCT person_id) >= 5 THEN count(DISTINCT person_id) END AS person_count,
       count(DISTINCT person_id) < 5 AS is_suppressed
FROM source_records JOIN standard_mappings USING (source_vocabulary_id, source_code)
WHERE person_id IS NOT NULL AND event_at IS NOT NULL
GROUP BY 1, 2
