-- uses: code_links
SELECT event_at::DATE AS event_date, source_vocabulary_id,
       count(*) FILTER (NOT late) AS record_count,
       count(*) FILTER (NOT late AND NOT mapped) AS unmapped_count,
       count(*) FILTER (late) AS late_count,
       unmapped_count / nullif(record_count, 0) AS unmapped_share
FROM (SELECT *, epoch_us(loaded_at) - epoch_us(event_at) > 168 * 3600 * 1000000::BIGINT AS late,
             EXISTS (FROM code_links m
                     WHERE m.source_vocabulary_id = r.source_vocabulary_id AND m.source_code = r.source_code) AS mapped
      FROM source_records r
      WHERE event_at IS NOT NULL)
GROUP BY 1, 2
