-- uses: snapshot_calendar
WITH held AS (
    SELECT DISTINCT snapshot_date, struct_pack(source_vocabulary_id, source_code, target_concept_id) AS link
    FROM mapping_snapshots
    WHERE source_code IS NOT NULL AND target_concept_id IS NOT NULL)
SELECT unnest(h.link), h.snapshot_date AS valid_from,
       (SELECT min(later.snapshot_date)
        FROM snapshot_calendar later
        WHERE later.snapshot_date > h.snapshot_date
          AND NOT EXISTS (FROM held x WHERE x.link = h.link AND x.snapshot_date = later.snapshot_date)) AS valid_to
FROM held h JOIN snapshot_calendar d USING (snapshot_date)
WHERE NOT EXISTS (FROM held x WHERE x.link = h.link AND x.snapshot_date = d.previous_date)
