-- uses: concept_stale
SELECT id AS vocabulary_id,
       EXISTS (FROM vocabulary v WHERE v.vocabulary_id = id) AS is_registered,
       EXISTS (FROM vocabulary v WHERE v.vocabulary_id = id AND vocabulary_reference = 'CH generated') AS has_marker,
       id LIKE 'CH_%' AS fits_pattern,
       starts_with(id, 'CH_') AS fits_literal,
       (SELECT count(*) FROM concept c WHERE c.vocabulary_id = id) AS concept_count,
       (SELECT count(*) FROM source_to_concept_map WHERE source_vocabulary_id = id) AS mapping_count,
       (SELECT count(*) FROM concept_stale s WHERE s.vocabulary_id = id) AS stale_count
FROM (SELECT vocabulary_id AS id FROM vocabulary
      UNION SELECT vocabulary_id FROM concept
      UNION SELECT source_vocabulary_id FROM source_to_concept_map)
