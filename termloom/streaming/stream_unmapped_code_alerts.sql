-- uses: code_links
SELECT source_vocabulary_id, source_code, min(arrived)::DATE AS first_seen,
       list_sort(list(arrived))[3]::DATE AS alerted_on
FROM (SELECT source_vocabulary_id, source_code, record_id, min(loaded_at) AS arrived
      FROM source_records ANTI JOIN code_links USING (source_vocabulary_id, source_code)
      WHERE source_vocabulary_id IS NOT NULL AND source_code IS NOT NULL
      GROUP BY ALL)
GROUP BY 1, 2
HAVING count(*) >= 3
