-- uses: converted_drug_records
SELECT order_id, line_number, ndc, ndc_format, ndc11, concept_id, concept_name
FROM converted_drug_records
LEFT JOIN concept ON vocabulary_id = 'NDC' AND concept_code = ndc11
