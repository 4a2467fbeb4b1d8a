SELECT greatest(coalesce(max(concept_id) + 1, 0), 2000000000)::BIGINT AS next_id
FROM concept
