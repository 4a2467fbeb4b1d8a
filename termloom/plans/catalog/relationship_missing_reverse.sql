WITH labels (relationship_id, reverse_id) AS (
    VALUES ('Maps to', 'Mapped from'), ('Mapped from', 'Maps to'), ('Is a', 'Subsumes'), ('Subsumes', 'Is a'),
           ('Replaced by', 'Replaces'), ('Replaces', 'Replaced by')),
valid AS (
    SELECT * REPLACE (if(relationship_id = 'Maps from', 'Mapped from', relationship_id) AS relationship_id)
    FROM concept_relationship
    WHERE invalid_reason IS NULL),
needed AS (
    SELECT e.concept_id_2 AS concept_id_1, e.concept_id_1 AS concept_id_2, reverse_id AS relationship_id,
           min(e.valid_start_date) AS valid_start_date, max(e.valid_end_date) AS valid_end_date,
           NULL::VARCHAR AS invalid_reason
    FROM valid e JOIN labels USING (relationship_id)
    GROUP BY 1, 2, 3)
SELECT * FROM needed ANTI JOIN valid USING (concept_id_1, concept_id_2, relationship_id)
