WITH lines AS (
    SELECT DISTINCT upload_id, line_number, if(ends_with(line_text, chr(13)), line_text[:-2], line_text) AS line
    FROM mapping_upload_lines
    WHERE line_number <> 1),
cut AS (
    SELECT upload_id, line_number,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){4}') AS well_formed,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                          lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')) AS field
    FROM lines)
SELECT upload_id, line_number,
       CASE WHEN well_formed IS NOT TRUE THEN 'malformed'
            WHEN field[1] IS NULL OR field[2] IS NULL THEN 'missing_key'
            WHEN regexp_full_match(field[4], '[0-9]{1,18}') IS NOT TRUE THEN 'bad_target'
            ELSE 'ok' END AS status,
       CASE status WHEN 'ok' THEN field[1] END AS source_code,
       CASE status WHEN 'ok' THEN field[2] END AS source_vocabulary_id,
       CASE status WHEN 'ok' THEN field[3] END AS source_code_description,
       CASE status WHEN 'ok' THEN field[4]::BIGINT END AS target_concept_id
FROM cut
