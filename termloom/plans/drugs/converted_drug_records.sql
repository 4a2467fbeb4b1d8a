-- The drug records with their layout and eleven-digit code.
SELECT *,
       replace(CASE ndc_format
                   WHEN '4-4-2' THEN '0' || ndc
                   WHEN '5-3-2' THEN ndc[1:6] || '0' || ndc[7:]
                   WHEN '5-4-1' THEN ndc[1:11] || '0' || ndc[12:]
                   WHEN '5-4-2' THEN ndc
                   WHEN 'plain11' THEN ndc
               END, '-', '') AS ndc11
FROM (SELECT *,
             CASE regexp_replace(ndc, '[0-9]', '9', 'g')
                 WHEN '9999-9999-99' THEN '4-4-2'
                 WHEN '99999-999-99' THEN '5-3-2'
                 WHEN '99999-9999-9' THEN '5-4-1'
                 WHEN '99999-9999-99' THEN '5-4-2'
                 WHEN '99999999999' THEN 'plain11'
                 WHEN '9999999999' THEN 'ambiguous10'
                 ELSE 'invalid'
             END AS ndc_format
      FROM drug_records)
