-- uses: converted_drug_records
WITH invalid AS (
    SELECT ndc, count(*) AS record_count,
           translate(regexp_replace(trim(ndc, ' ' || chr(9) || chr(10) || chr(13)), '^[Nn][Dd][Cc][ :#]*', ''),
                     'Oo* ‐‑–—−０１２３４５６７８９', '000------0123456789') AS code
    FROM converted_drug_records
    WHERE ndc_format = 'invalid' AND ndc IS NOT NULL
    GROUP BY ndc)
SELECT *, CASE WHEN concept_id IS NOT NULL THEN 'repaired'
               WHEN ndc11 IS NOT NULL THEN 'unconfirmed'
               ELSE 'beyond_repair' END AS status
FROM (SELECT *, (SELECT min(concept_id) FROM concept WHERE vocabulary_id = 'NDC' AND concept_code = ndc11) AS concept_id
      FROM (SELECT ndc, record_count,
                   replace(CASE regexp_replace(code, '[0-9]', '9', 'g')
                               WHEN '9999-9999-99' THEN '0' || code
                               WHEN '99999-999-99' THEN code[1:6] || '0' || code[7:]
                               WHEN '99999-9999-9' THEN code[1:11] || '0' || code[12:]
                               WHEN '99999-9999-99' THEN code
                               WHEN '99999999999' THEN code
                           END, '-', '') AS ndc11
            FROM invalid))
