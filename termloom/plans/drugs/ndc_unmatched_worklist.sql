-- uses: converted_drug_records
WITH unmatched AS (
    SELECT ndc11, count(*) AS record_count, count(DISTINCT ndc) AS spelling_count,
           max(dispensed_at)::DATE AS last_dispensed
    FROM converted_drug_records
    WHERE ndc11 IS NOT NULL AND NOT EXISTS (FROM concept WHERE vocabulary_id = 'NDC' AND concept_code = ndc11)
    GROUP BY ndc11)
SELECT unmatched.*, count(concept_id) AS sibling_count, min(concept_id) AS sibling_concept_id
FROM unmatched
LEFT JOIN concept ON vocabulary_id = 'NDC' AND length(concept_code) = 11 AND concept_code[1:9] = ndc11[1:9]
GROUP BY ALL
