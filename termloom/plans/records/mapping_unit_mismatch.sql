-- uses: code_links
WITH measured AS (
    SELECT code_links.*, unit_source_value
    FROM source_records JOIN code_links USING (source_vocabulary_id, source_code)
    WHERE unit_source_value IS NOT NULL),
by_link AS (
    SELECT source_vocabulary_id, source_code, target_concept_id, unit_source_value AS code_unit,
           count(*) AS code_unit_count
    FROM measured
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY source_vocabulary_id, source_code, target_concept_id
                               ORDER BY count(*) DESC, unit_source_value) = 1),
by_target AS (
    SELECT target_concept_id, unit_source_value AS target_unit, count(*) AS target_unit_count
    FROM measured
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY target_concept_id ORDER BY count(*) DESC, unit_source_value) = 1)
SELECT * FROM by_link JOIN by_target USING (target_concept_id) WHERE code_unit <> target_unit
