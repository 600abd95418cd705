WITH lines AS (
  SELECT line_id, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM doc_dump WHERE coll = 'user_contact'
), judged AS (
  SELECT line_id,
    CASE WHEN length(b) = 0 THEN 'blank'
         WHEN NOT json_valid(b) THEN 'not_json'
         WHEN json_type(b) <> 'OBJECT' THEN 'not_object'
         WHEN NOT (json_type(b, '$._id') = 'VARCHAR'
                   OR (json_type(b, '$._id') = 'OBJECT' AND json_extract_string(b, '$._id."$oid"') IS NOT NULL))
              OR json_type(b, '$._id') IS NULL THEN 'no_id' END AS reason
  FROM lines
)
SELECT line_id, reason FROM judged WHERE reason IS NOT NULL
