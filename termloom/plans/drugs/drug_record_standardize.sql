-- uses: converted_drug_records, standard_edges
WITH numbered AS (SELECT *, row_number() OVER () AS row_id FROM converted_drug_records),
chosen AS (
    SELECT order_id, line_number, ndc11, concept_id,
           concept_id IS NOT NULL AND dispensed_at IS NOT NULL
               AND (valid_start_date IS NULL OR valid_start_date <= dispensed_at::DATE)
               AND (valid_end_date IS NULL OR dispensed_at::DATE <= valid_end_date) AS in_date
    FROM numbered
    LEFT JOIN concept ON vocabulary_id = 'NDC' AND concept_code = ndc11
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY in_date DESC, concept_id DESC) = 1)
SELECT order_id, line_number, ndc11, coalesce(concept_id, 0) AS source_concept_id, in_date,
       coalesce(to_id, 0) AS drug_concept_id
FROM chosen
LEFT JOIN standard_edges ON from_id = concept_id
