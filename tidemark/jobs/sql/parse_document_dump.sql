WITH lines AS (
  SELECT line_id, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM doc_dump WHERE coll = 'user_contact'
), docs AS (
  SELECT line_id, b FROM lines
  WHERE json_valid(b) AND json_type(b) = 'OBJECT'
    AND (json_type(b, '$._id') = 'VARCHAR'
         OR (json_type(b, '$._id') = 'OBJECT' AND json_extract_string(b, '$._id."$oid"') IS NOT NULL))
)
SELECT line_id,
  CASE WHEN json_type(b, '$._id') = 'VARCHAR' THEN json_extract_string(b, '$._id')
       ELSE json_extract_string(b, '$._id."$oid"') END AS _id,
  CASE json_type(b, '$.createTime."$date"')
       WHEN 'VARCHAR' THEN CAST(json_extract_string(b, '$.createTime."$date"') AS TIMESTAMPTZ)
       WHEN 'OBJECT' THEN make_timestamp(CAST(json_extract_string(b, '$.createTime."$date"."$numberLong"') AS BIGINT) * 1000)::TIMESTAMPTZ END AS createTime,
  CASE json_type(b, '$.updateTime."$date"')
       WHEN 'VARCHAR' THEN CAST(json_extract_string(b, '$.updateTime."$date"') AS TIMESTAMPTZ)
       WHEN 'OBJECT' THEN make_timestamp(CAST(json_extract_string(b, '$.updateTime."$date"."$numberLong"') AS BIGINT) * 1000)::TIMESTAMPTZ END AS updateTime,
  CASE json_type(b, '$.reportTime."$date"')
       WHEN 'VARCHAR' THEN CAST(json_extract_string(b, '$.reportTime."$date"') AS TIMESTAMPTZ)
       WHEN 'OBJECT' THEN make_timestamp(CAST(json_extract_string(b, '$.reportTime."$date"."$numberLong"') AS BIGINT) * 1000)::TIMESTAMPTZ END AS reportTime,
  CASE WHEN json_type(b, '$.deleted') = 'BOOLEAN' THEN CAST(json_extract(b, '$.deleted') AS BOOLEAN) END AS deleted,
  CASE WHEN json_type(b, '$.mobile') = 'VARCHAR' THEN json_extract_string(b, '$.mobile') END AS mobile,
  CASE WHEN json_type(b, '$.name') = 'VARCHAR' THEN json_extract_string(b, '$.name') END AS name,
  CASE WHEN json_type(b, '$.userId') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.userId') AS BIGINT)
       WHEN json_type(b, '$.userId') = 'OBJECT' THEN TRY_CAST(coalesce(json_extract_string(b, '$.userId."$numberLong"'), json_extract_string(b, '$.userId."$numberInt"')) AS BIGINT) END AS userId,
  CASE WHEN json_type(b, '$._class') = 'VARCHAR' THEN json_extract_string(b, '$._class') END AS _class
FROM docs
