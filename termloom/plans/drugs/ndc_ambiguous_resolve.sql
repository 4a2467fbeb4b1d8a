WITH codes AS (
    SELECT ndc, count(*) AS record_count FROM drug_records WHERE regexp_full_match(ndc, '[0-9]{10}') GROUP BY ndc),
tried AS (
    SELECT *, unnest(['0' || ndc, ndc[1:5] || '0' || ndc[6:], ndc[1:9] || '0' || ndc[10:]]) AS padded FROM codes)
SELECT ndc,
       count(DISTINCT c.concept_code) AS match_count,
       CASE match_count WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       CASE match_count WHEN 1 THEN min(c.concept_code) END AS ndc11,
       CASE match_count WHEN 1 THEN min(c.concept_id) END AS concept_id,
       record_count
FROM tried
LEFT JOIN concept c ON vocabulary_id = 'NDC' AND concept_code = padded
GROUP BY ndc, record_count
