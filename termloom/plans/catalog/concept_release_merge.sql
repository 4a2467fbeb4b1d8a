-- uses: released_concepts
WITH changed AS (FROM released_concepts EXCEPT FROM concept)
SELECT *, if(concept_id IN (SELECT concept_id FROM concept), 'updated', 'inserted') AS merge_action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM concept ANTI JOIN changed USING (concept_id)
