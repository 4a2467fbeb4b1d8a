WITH listed AS (
    SELECT source_vocabulary_id, source_code, target_concept_id, count(*) AS n
    FROM source_to_concept_map
    WHERE source_code IS NOT NULL AND target_concept_id IS NOT NULL
    GROUP BY ALL),
linked AS (
    SELECT vocabulary_id AS source_vocabulary_id, concept_code AS source_code, concept_id_2 AS target_concept_id,
           count(*) AS n
    FROM concept_relationship e JOIN concept ON concept_id = concept_id_1
    WHERE relationship_id = 'Maps to' AND e.invalid_reason IS NULL
      AND concept_id >= 2000000000 AND concept_code IS NOT NULL
    GROUP BY ALL)
SELECT source_vocabulary_id, source_code, target_concept_id,
       coalesce(listed.n, 0) AS mapping_count, coalesce(linked.n, 0) AS edge_count,
       CASE WHEN linked.n IS NULL THEN 'missing_edge' WHEN listed.n IS NULL THEN 'extra_edge' ELSE 'count_differs' END
           AS drift
FROM listed FULL JOIN linked USING (source_vocabulary_id, source_code, target_concept_id)
WHERE listed.n IS DISTINCT FROM linked.n
