-- uses: converted_drug_records
SELECT *, CASE WHEN ndc11 IS NULL THEN 'unconvertible' WHEN concept_id IS NULL THEN 'unmatched' ELSE 'matched' END
              AS status
FROM (SELECT order_id, line_number, ndc, ndc11,
             (SELECT min(concept_id) FROM concept WHERE vocabulary_id = 'NDC' AND concept_code = ndc11) AS concept_id
      FROM converted_drug_records)
