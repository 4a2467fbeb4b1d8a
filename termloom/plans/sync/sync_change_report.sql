-- uses: vocabulary_sync, concept_sync, relationship_rebuild
WITH events (table_name, group_name, kind) AS (
    SELECT 'vocabulary', vocabulary_id, 'before' FROM vocabulary
    UNION ALL SELECT 'vocabulary', vocabulary_id, 'after' FROM vocabulary_sync
    UNION ALL SELECT 'vocabulary', vocabulary_id, 'insert' FROM (FROM vocabulary_sync EXCEPT ALL FROM vocabulary)
    UNION ALL SELECT 'vocabulary', vocabulary_id, 'delete' FROM (FROM vocabulary EXCEPT ALL FROM vocabulary_sync)
    UNION ALL SELECT 'concept', vocabulary_id, 'before' FROM concept
    UNION ALL SELECT 'concept', vocabulary_id, 'after' FROM concept_sync
    UNION ALL SELECT 'concept', vocabulary_id, 'insert' FROM concept_sync ANTI JOIN concept USING (concept_id)
    UNION ALL SELECT 'concept', vocabulary_id, 'delete' FROM concept ANTI JOIN concept_sync USING (concept_id)
    UNION ALL SELECT 'concept', vocabulary_id, 'update'
              FROM (FROM concept_sync EXCEPT FROM concept) SEMI JOIN concept USING (concept_id)
    UNION ALL SELECT 'concept_relationship', relationship_id, 'before' FROM concept_relationship
    UNION ALL SELECT 'concept_relationship', relationship_id, 'after' FROM relationship_rebuild
    UNION ALL SELECT 'concept_relationship', relationship_id, 'insert'
              FROM (FROM relationship_rebuild EXCEPT ALL FROM concept_relationship)
    UNION ALL SELECT 'concept_relationship', relationship_id, 'delete'
              FROM (FROM concept_relationship EXCEPT ALL FROM relationship_rebuild))
SELECT table_name, group_name,
       count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'after') AS rows_after,
       count(*) FILTER (kind = 'insert') AS inserted_count,
       count(*) FILTER (kind = 'update') AS updated_count,
       count(*) FILTER (kind = 'delete') AS deleted_count
FROM events
GROUP BY ALL
