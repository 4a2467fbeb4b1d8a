-- uses: wanted_concepts
SELECT DISTINCT c.concept_id, w.* EXCLUDE (target_concept_id)
FROM wanted_concepts w
JOIN concept_prune c USING (vocabulary_id, concept_code, concept_name)
WHERE c.domain_id <> w.domain_id OR c.concept_class_id <> w.concept_class_id
