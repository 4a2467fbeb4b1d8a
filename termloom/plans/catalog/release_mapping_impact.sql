-- uses: released_concepts
SELECT m.*,
       CASE WHEN o.concept_id IS NULL THEN 'target_added'
            WHEN o.standard_concept = 'S' AND n.standard_concept IS DISTINCT FROM 'S' THEN 'lost_standard'
            WHEN o.domain_id IS DISTINCT FROM n.domain_id THEN 'domain_changed'
            WHEN o.concept_class_id IS DISTINCT FROM n.concept_class_id THEN 'class_changed' END AS impact,
       o.domain_id AS old_domain_id,
       n.domain_id AS new_domain_id,
       (SELECT count(*) FROM source_records r
        WHERE r.source_vocabulary_id = m.source_vocabulary_id AND r.source_code = m.source_code) AS record_count
FROM (SELECT DISTINCT source_vocabulary_id, source_code, target_concept_id FROM source_to_concept_map) m
JOIN released_concepts n ON n.concept_id = target_concept_id
LEFT JOIN concept o ON o.concept_id = target_concept_id
WHERE impact IS NOT NULL
