WITH m AS (
    SELECT source_vocabulary_id AS vocabulary_id, source_code AS concept_code,
           source_code_description AS concept_name, target_concept_id
    FROM source_to_concept_map),
kept AS (
    SELECT * FROM concept WHERE NOT starts_with(vocabulary_id, 'CH_')
    UNION
    SELECT * FROM concept SEMI JOIN m USING (vocabulary_id, concept_code, concept_name)),
wanted AS (
    SELECT m.*, t.domain_id, t.concept_class_id
    FROM m JOIN kept t ON t.concept_id = m.target_concept_id
    QUALIFY row_number() OVER (PARTITION BY m.vocabulary_id, m.concept_code, m.concept_name ORDER BY t.concept_id) = 1),
synced AS (
    SELECT c.concept_id, c.vocabulary_id, c.concept_code,
           CASE WHEN c.domain_id <> w.domain_id OR c.concept_class_id <> w.concept_class_id
                THEN w.domain_id ELSE c.domain_id END AS domain_id
    FROM kept c LEFT JOIN wanted w USING (vocabulary_id, concept_code, concept_name)
    UNION ALL
    SELECT (SELECT greatest(max(concept_id), 2999999999) FROM concept)
               + row_number() OVER (ORDER BY vocabulary_id, concept_code NULLS FIRST, concept_name NULLS FIRST),
           vocabulary_id, concept_code, domain_id
    FROM wanted ANTI JOIN kept USING (vocabulary_id, concept_code, concept_name)),
links AS (
    SELECT DISTINCT c.*, m.target_concept_id
    FROM synced c JOIN m USING (vocabulary_id, concept_code)
    WHERE m.target_concept_id IS NOT NULL)
SELECT concept_id AS concept_id_1, target_concept_id AS concept_id_2, 'Maps to' AS relationship_id,
       vocabulary_id, concept_code, domain_id
FROM links
UNION ALL
SELECT target_concept_id, concept_id, 'Mapped from', vocabulary_id, concept_code, domain_id FROM links
