-- The latest released version of each concept.
SELECT * EXCLUDE (release_date)
FROM concept_release
QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY release_date DESC) = 1
