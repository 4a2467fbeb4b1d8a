-- uses: converted_drug_records
SELECT order_id, line_number, ndc, ndc_format FROM converted_drug_records
