-- uses: concept_stale, relationship_rebuild
SELECT concept_id_1, concept_id_2, relationship_id,
       CASE WHEN a.concept_id IS NULL OR b.concept_id IS NULL THEN 'dangling'
            WHEN concept_id_1 IN (SELECT concept_id FROM concept_stale)
              OR concept_id_2 IN (SELECT concept_id FROM concept_stale) THEN 'concept_deleted'
            ELSE 'not_rebuilt' END AS loss_reason,
       row_count
FROM (SELECT concept_id_1, concept_id_2, relationship_id, count(*) AS row_count
      FROM concept_relationship
      ANTI JOIN relationship_rebuild USING (concept_id_1, concept_id_2, relationship_id)
      GROUP BY ALL)
LEFT JOIN concept a ON a.concept_id = concept_id_1
LEFT JOIN concept b ON b.concept_id = concept_id_2
