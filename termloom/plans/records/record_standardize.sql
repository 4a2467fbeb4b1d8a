-- uses: standard_edges
WITH latest AS (
    SELECT * FROM source_records
    QUALIFY row_number() OVER (
        PARTITION BY record_id
        ORDER BY loaded_at DESC, source_vocabulary_id DESC NULLS LAST, source_code DESC NULLS LAST,
                 event_at DESC NULLS LAST, person_id DESC NULLS LAST) = 1),
sources AS (
    SELECT record_id, concept_id
    FROM latest JOIN concept ON vocabulary_id = source_vocabulary_id AND concept_code = source_code),
targets AS (SELECT DISTINCT record_id, to_id, domain_id FROM sources JOIN standard_edges ON from_id = concept_id)
SELECT record_id, coalesce(to_id, 0) AS target_concept_id,
       (SELECT coalesce(min(concept_id), 0) FROM sources s WHERE s.record_id = latest.record_id) AS source_concept_id,
       domain_id, person_id, event_at::DATE AS event_date
FROM latest LEFT JOIN targets USING (record_id)
