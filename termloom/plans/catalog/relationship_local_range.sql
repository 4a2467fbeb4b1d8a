SELECT * FROM concept_relationship WHERE greatest(concept_id_1, concept_id_2) >= 2000000000
