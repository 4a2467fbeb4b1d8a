-- uses: vocabulary_prune
SELECT * FROM vocabulary_prune
UNION ALL
SELECT id, id, 'CH generated', '2024-09-27', 0
FROM (SELECT source_vocabulary_id AS id FROM source_to_concept_map
      EXCEPT
      SELECT vocabulary_id FROM vocabulary_prune WHERE vocabulary_name = vocabulary_id)
