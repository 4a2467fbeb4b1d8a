SELECT submission_id, source_value, s.concept_id,
       CASE WHEN regexp_full_match(coalesce(source_value, ''), '[ \t\r\n]*') THEN 'missing_source_value'
            WHEN s.concept_id IS NULL THEN 'missing_concept_id'
            WHEN c.concept_id IS NULL THEN 'unknown_concept'
            WHEN standard_concept IS DISTINCT FROM 'S' THEN 'not_standard'
            ELSE 'ok' END AS status
FROM submissions s LEFT JOIN concept c ON c.concept_id = s.concept_id
