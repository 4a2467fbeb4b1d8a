-- uses: accepted_submissions
WITH votes AS (SELECT DISTINCT value_key, site_name, concept_id FROM accepted_submissions),
leaders AS (
    SELECT value_key, concept_id, count(*) AS vote_count
    FROM votes
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY value_key ORDER BY count(*) DESC, concept_id) = 1),
spread AS (
    SELECT value_key, count(DISTINCT [site_name]) AS site_count, count(DISTINCT concept_id) AS concept_count
    FROM votes
    GROUP BY 1)
SELECT *, vote_count / site_count AS agreement FROM leaders JOIN spread USING (value_key)
