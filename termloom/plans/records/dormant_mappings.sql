SELECT m.*, count(event_at) AS record_count, max(event_at)::DATE AS last_used,
       (DATE '2024-09-27' - last_used)::INTEGER AS days_idle
FROM (SELECT source_vocabulary_id, source_code, count(*) AS mapping_count
      FROM source_to_concept_map
      WHERE source_code IS NOT NULL
      GROUP BY ALL) m
LEFT JOIN source_records USING (source_vocabulary_id, source_code)
GROUP BY 1, 2, 3
HAVING record_count = 0 OR days_idle > 180
