WITH owned AS (SELECT concept_id FROM concept WHERE vocabulary_id LIKE 'CH_%')
SELECT * FROM concept_relationship WHERE concept_id_1 NOT IN (FROM owned) AND concept_id_2 NOT IN (FROM owned)
