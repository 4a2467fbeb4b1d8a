-- uses: snapshot_calendar
WITH codes AS (
    SELECT snapshot_date, source_vocabulary_id, source_code,
           list_sort(list(DISTINCT target_concept_id)) AS targets,
           list_sort(list(DISTINCT source_code_description)) AS descriptions,
           count(DISTINCT target_concept_id) AS target_count
    FROM mapping_snapshots
    WHERE source_code IS NOT NULL
    GROUP BY ALL),
earlier AS (
    SELECT codes.* REPLACE (d.snapshot_date AS snapshot_date)
    FROM codes JOIN snapshot_calendar d ON d.previous_date = codes.snapshot_date),
later AS (
    SELECT codes.* FROM codes JOIN snapshot_calendar USING (snapshot_date) WHERE previous_date IS NOT NULL)
SELECT snapshot_date, source_vocabulary_id, source_code,
       CASE WHEN a.targets IS NULL THEN 'added'
            WHEN b.targets IS NULL THEN 'removed'
            WHEN a.targets IS DISTINCT FROM b.targets AND a.descriptions IS DISTINCT FROM b.descriptions THEN 'both'
            WHEN a.targets IS DISTINCT FROM b.targets THEN 'retargeted'
            WHEN a.descriptions IS DISTINCT FROM b.descriptions THEN 'renamed' END AS change_kind,
       coalesce(a.target_count, 0) AS targets_before,
       coalesce(b.target_count, 0) AS targets_after
FROM earlier a FULL JOIN later b USING (snapshot_date, source_vocabulary_id, source_code)
WHERE change_kind IS NOT NULL
