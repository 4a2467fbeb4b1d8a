-- uses: concept_sync, relationship_rebuild
SELECT concept_id, vocabulary_id, concept_code, concept_name,
       (SELECT count(*) FROM relationship_rebuild WHERE concept_id_1 = concept_id) AS edges_out,
       (SELECT count(*) FROM relationship_rebuild WHERE concept_id_2 = concept_id) AS edges_in
FROM concept_sync
WHERE concept_id >= 2000000000
