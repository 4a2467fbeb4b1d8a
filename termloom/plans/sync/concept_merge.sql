-- uses: concept_changeset
SELECT * EXCLUDE (change_kind)
FROM (SELECT * FROM concept_changeset WHERE change_kind <> 'conflict'
      UNION ALL
      SELECT *, NULL FROM concept_prune)
QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY change_kind NULLS LAST) = 1
