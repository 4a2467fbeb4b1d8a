-- uses: accepted_submissions
WITH votes AS (SELECT DISTINCT value_key, site_name, concept_id FROM accepted_submissions)
SELECT a.site_name AS site_a, b.site_name AS site_b,
       count(DISTINCT value_key) AS shared_count,
       count(DISTINCT value_key) FILTER (a.concept_id = b.concept_id) AS agreed_count,
       agreed_count / shared_count AS agreement
FROM votes a JOIN votes b USING (value_key)
WHERE a.site_name < b.site_name
GROUP BY 1, 2
