-- uses: converted_drug_records
SELECT *, record_count / sum(record_count) OVER (PARTITION BY source_system, month_start) AS format_share
FROM (SELECT source_system, date_trunc('month', dispensed_at)::DATE AS month_start, ndc_format,
             count(*) AS record_count, count(DISTINCT ndc) AS code_count
      FROM converted_drug_records
      GROUP BY ALL)
