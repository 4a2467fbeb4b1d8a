WITH RECURSIVE ties AS (
    SELECT unnest([concept_id_1, concept_id_2]) AS a, unnest([concept_id_2, concept_id_1]) AS b
    FROM concept_relationship
    WHERE relationship_id = 'Maps to' AND invalid_reason IS NULL
      AND concept_id_1 <> concept_id_2 AND concept_id_1 <> 0 AND concept_id_2 <> 0),
lowest (concept_id, component_id) USING KEY (concept_id) AS (
    SELECT DISTINCT a, a FROM ties
    UNION ALL
    SELECT b, min(fresh.component_id)
    FROM lowest fresh JOIN ties ON a = fresh.concept_id JOIN recurring.lowest known ON known.concept_id = b
    WHERE fresh.component_id < known.component_id
    GROUP BY b)
SELECT *, count(*) OVER component AS component_size,
       count(*) FILTER (concept_id >= 2000000000) OVER component AS local_count
FROM lowest
WINDOW component AS (PARTITION BY component_id)
