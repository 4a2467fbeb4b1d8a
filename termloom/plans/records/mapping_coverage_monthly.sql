-- uses: standard_mappings
SELECT facility, source_vocabulary_id, date_trunc('month', event_at)::DATE AS month_start,
       count(*) AS record_count, count(*) FILTER (covered) AS covered_count,
       count(DISTINCT source_code) AS code_count, count(DISTINCT source_code) FILTER (covered) AS covered_code_count,
       covered_count / record_count AS covered_share
FROM (SELECT *, EXISTS (FROM standard_mappings m
                        WHERE m.source_vocabulary_id = r.source_vocabulary_id
                          AND m.source_code = r.source_code) AS covered
      FROM source_records r)
GROUP BY 1, 2, 3
