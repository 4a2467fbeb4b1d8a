-- uses: concept_merge
SELECT * FROM concept_merge
