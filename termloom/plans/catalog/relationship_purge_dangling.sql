SELECT e.*
FROM concept_relationship e
JOIN concept a ON a.concept_id = e.concept_id_1
JOIN concept b ON b.concept_id = e.concept_id_2
