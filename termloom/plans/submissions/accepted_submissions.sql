-- uses: mapping_submission_check
-- The usable submissions, with their value in the form in which sites compare it.
SELECT *, lower(trim(source_value, ' ' || chr(9) || chr(10) || chr(13))) AS value_key
FROM submissions
WHERE submission_id IN (SELECT submission_id FROM mapping_submission_check WHERE status = 'ok')
