WITH RECURSIVE arcs AS (
    SELECT relationship_id, concept_id_1 AS a, concept_id_2 AS b
    FROM concept_relationship
    WHERE relationship_id IN ('Maps to', 'Replaced by', 'Is a')
      AND invalid_reason IS NULL AND concept_id_1 <> concept_id_2),
reach AS (
    FROM arcs
    UNION
    SELECT r.relationship_id, r.a, e.b FROM reach r JOIN arcs e ON e.relationship_id = r.relationship_id AND e.a = r.b)
SELECT there.relationship_id, there.a AS concept_id, min(there.b) AS cycle_id, count(*) AS cycle_size
FROM reach there
JOIN reach back ON back.relationship_id = there.relationship_id AND back.a = there.b AND back.b = there.a
GROUP BY 1, 2
