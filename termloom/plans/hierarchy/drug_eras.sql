-- uses: converted_drug_records, package_ingredients
WITH latest AS (
    SELECT DISTINCT ON (order_id, line_number) *
    FROM converted_drug_records
    ORDER BY loaded_at DESC, ndc DESC NULLS LAST, person_id DESC NULLS LAST, dispensed_at DESC NULLS LAST,
             quantity DESC NULLS LAST),
exposures AS (
    SELECT struct_pack(person_id, ingredient_concept_id) AS who, dispensed_at::DATE AS day
    FROM latest JOIN package_ingredients USING (ndc11)
    WHERE person_id IS NOT NULL AND dispensed_at IS NOT NULL AND coalesce(quantity >= 0, true)),
starts AS (
    SELECT DISTINCT who, day AS era_start
    FROM exposures e
    WHERE NOT EXISTS (FROM exposures x WHERE x.who = e.who AND e.day - x.day BETWEEN 1 AND 30))
SELECT e.who.person_id, e.who.ingredient_concept_id, era_start, max(day) AS era_end, count(*) AS line_count
FROM exposures e ASOF JOIN starts s ON e.who = s.who AND day >= era_start
GROUP BY ALL
