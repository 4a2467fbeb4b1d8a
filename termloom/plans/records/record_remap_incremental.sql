-- uses: code_links
WITH earlier AS (
    SELECT record_id, target_concept_id FROM source_records JOIN code_links USING (source_vocabulary_id, source_code)),
later AS (
    SELECT record_id, target_concept_id
    FROM source_records JOIN mapping_snapshots USING (source_vocabulary_id, source_code)
    WHERE target_concept_id <> 0 AND snapshot_date = (SELECT max(snapshot_date) FROM mapping_snapshots))
SELECT *, 'delete' AS change_kind FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT *, 'insert' FROM (FROM later EXCEPT FROM earlier)
