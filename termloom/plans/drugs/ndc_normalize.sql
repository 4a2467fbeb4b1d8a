-- uses: converted_drug_records
SELECT order_id, line_number, ndc, ndc_format, ndc11[1:5] || '-' || ndc11[6:9] || '-' || ndc11[10:11] AS ndc_542, ndc11
FROM converted_drug_records
