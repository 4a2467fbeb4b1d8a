-- uses: accepted_submissions
WITH tallies AS (
    SELECT value_key, concept_id, count(DISTINCT site_name) AS vote_count FROM accepted_submissions GROUP BY ALL),
settled AS (
    SELECT * FROM tallies t
    WHERE vote_count >= 2
      AND NOT EXISTS (FROM tallies o
                      WHERE o.value_key = t.value_key AND o.concept_id <> t.concept_id
                        AND o.vote_count >= t.vote_count))
SELECT source_code, source_vocabulary_id, source_code_description, concept_id AS target_concept_id, vote_count
FROM local_codes
ANTI JOIN source_to_concept_map USING (source_vocabulary_id, source_code)
JOIN settled ON value_key = lower(trim(source_code_description, ' ' || chr(9) || chr(10) || chr(13)))
WHERE source_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_vocabulary_id, source_code ORDER BY vote_count DESC, source_code_description) = 1
