WITH RECURSIVE standard AS (SELECT concept_id FROM concept WHERE standard_concept = 'S'),
links AS (
    SELECT DISTINCT source_vocabulary_id, source_code, target_concept_id
    FROM source_to_concept_map
    WHERE source_code IS NOT NULL AND target_concept_id IS NOT NULL),
walk (start, node, hops) USING KEY (start, node) AS (
    SELECT DISTINCT target_concept_id, target_concept_id, 0 FROM links
    UNION ALL
    SELECT DISTINCT w.start, e.concept_id_2, w.hops + 1
    FROM walk w JOIN concept_relationship e ON e.concept_id_1 = w.node
    WHERE relationship_id = 'Maps to' AND invalid_reason IS NULL AND w.node NOT IN (FROM standard)
      AND NOT EXISTS (FROM recurring.walk seen WHERE seen.start = w.start AND seen.node = e.concept_id_2))
SELECT links.*, node AS standard_concept_id, hops
FROM links LEFT JOIN (FROM walk WHERE node IN (FROM standard)) ON start = target_concept_id
