SELECT id AS vocabulary_id,
       (SELECT count(*) FROM vocabulary WHERE vocabulary_id = id) AS vocabulary_rows,
       (SELECT count(*) FROM vocabulary WHERE vocabulary_id = id AND vocabulary_version = '2024-09-27')
           AS rows_dated_today,
       (SELECT count(*) FROM concept WHERE vocabulary_id = id) AS concept_count,
       (SELECT max(concept_id) FROM concept WHERE vocabulary_id = id) AS max_concept_id,
       (SELECT count(*) FROM concept JOIN concept_relationship ON concept_id_1 = concept_id WHERE vocabulary_id = id)
           AS edges_out,
       (SELECT count(*) FROM concept JOIN concept_relationship ON concept_id_2 = concept_id WHERE vocabulary_id = id)
           AS edges_in
FROM (SELECT vocabulary_id AS id FROM vocabulary UNION SELECT vocabulary_id FROM concept)
