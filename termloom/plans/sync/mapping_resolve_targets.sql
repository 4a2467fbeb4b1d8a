-- uses: concept_prune
SELECT m.*, t.domain_id, t.concept_class_id
FROM source_to_concept_map m
JOIN concept_prune t ON t.concept_id = m.target_concept_id
