-- uses: accepted_submissions
SELECT site_name, value_key, submission_id, concept_id, count(*) OVER (PARTITION BY site_name, value_key) accepted_count
FROM accepted_submissions
QUALIFY row_number() OVER (
    PARTITION BY site_name, value_key ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
