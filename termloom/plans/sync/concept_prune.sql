-- uses: concept_stale
SELECT * FROM concept ANTI JOIN concept_stale USING (concept_id)
