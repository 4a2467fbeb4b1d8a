-- uses: converted_drug_records, package_ingredients
SELECT ingredient_concept_id, date_trunc('month', dispensed_at)::DATE AS month_start,
       count(DISTINCT (order_id, line_number)) AS line_count, count(DISTINCT person_id) AS person_count
FROM converted_drug_records JOIN package_ingredients USING (ndc11)
GROUP BY 1, 2
