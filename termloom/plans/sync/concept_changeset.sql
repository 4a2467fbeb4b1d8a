-- uses: concept_inserts, concept_updates
SELECT *, 'insert' AS change_kind FROM concept_inserts
UNION ALL
SELECT *, CASE count(*) OVER (PARTITION BY concept_id) WHEN 1 THEN 'update' ELSE 'conflict' END FROM concept_updates
