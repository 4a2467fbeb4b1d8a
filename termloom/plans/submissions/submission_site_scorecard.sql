-- uses: accepted_submissions
SELECT s.site_name, count(*) AS submission_count, count(a.value_key) AS accepted_count,
       accepted_count / submission_count AS accepted_share,
       count(a.usage_count) AS with_usage_count,
       count(*) FILTER (regexp_matches(a.remark, '[^ \t\r\n]')) AS with_remark_count,
       count(DISTINCT a.concept_id) AS concept_count
FROM submissions s LEFT JOIN accepted_submissions a USING (submission_id)
GROUP BY 1
