WITH survivors AS (
    SELECT a.concept_id, min(b.concept_id) AS survivor
    FROM concept a JOIN concept b USING (vocabulary_id, concept_code, concept_name)
    WHERE a.concept_id >= 2000000000 AND b.concept_id >= 2000000000
    GROUP BY 1)
SELECT *, count(*) AS row_count
FROM (SELECT e.* REPLACE (coalesce(a.survivor, concept_id_1) AS concept_id_1,
                          coalesce(b.survivor, concept_id_2) AS concept_id_2)
      FROM concept_relationship e
      LEFT JOIN survivors a ON a.concept_id = e.concept_id_1
      LEFT JOIN survivors b ON b.concept_id = e.concept_id_2)
GROUP BY ALL
