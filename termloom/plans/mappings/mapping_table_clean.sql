WITH coded AS (FROM source_to_concept_map WHERE source_code IS NOT NULL),
described AS (FROM coded WHERE regexp_matches(source_code_description, '[^ \t\r\n]')),
stored AS (
    SELECT source_vocabulary_id, source_code, arg_min(concept_name, concept_id) AS text
    FROM described
    JOIN concept ON vocabulary_id = source_vocabulary_id AND concept_code = source_code
    WHERE lower(regexp_replace(concept_name, '[ \t\r\n]', '', 'g'))
        = lower(regexp_replace(source_code_description, '[ \t\r\n]', '', 'g'))
    GROUP BY ALL),
usual AS (
    SELECT source_vocabulary_id, source_code, source_code_description AS text
    FROM described
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY source_vocabulary_id, source_code ORDER BY count(*) DESC, text) = 1),
links AS (
    SELECT source_vocabulary_id, source_code, target_concept_id, count(*) AS row_count
    FROM coded
    GROUP BY 1, 2, 3
    QUALIFY target_concept_id IS NOT NULL OR count(*) OVER (PARTITION BY source_vocabulary_id, source_code) = 1)
SELECT source_code, source_vocabulary_id, coalesce(stored.text, usual.text, source_code) AS source_code_description,
       target_concept_id, row_count,
       CASE WHEN stored.text IS NOT NULL THEN 'concept' WHEN usual.text IS NOT NULL THEN 'mapping' ELSE 'code' END
           AS description_source
FROM links
LEFT JOIN stored USING (source_vocabulary_id, source_code)
LEFT JOIN usual USING (source_vocabulary_id, source_code)
