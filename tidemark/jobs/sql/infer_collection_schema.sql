WITH docs AS (
  SELECT coll, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM doc_dump
), objs AS (
  SELECT coll, b FROM docs WHERE json_valid(b) AND json_type(b) = 'OBJECT'
), fields AS (
  SELECT coll, unnest(json_keys(b)) AS field, b FROM objs
), typed AS (
  SELECT coll, field, json_type(b, '$."' || field || '"') AS jt,
         json_extract(b, '$."' || field || '"') AS val
  FROM fields
)
SELECT coll, field,
  CASE
    WHEN jt = 'OBJECT' AND json_keys(val)[1] = '$oid' THEN 'objectid'
    WHEN jt = 'OBJECT' AND json_keys(val)[1] = '$date' THEN 'timestamp'
    WHEN jt = 'OBJECT' AND json_keys(val)[1] = '$numberInt' THEN 'int'
    WHEN jt = 'OBJECT' AND json_keys(val)[1] = '$numberLong' THEN 'bigint'
    WHEN jt = 'OBJECT' AND json_keys(val)[1] = '$numberDecimal' THEN 'decimal'
    WHEN jt = 'OBJECT' THEN 'struct'
    WHEN jt = 'ARRAY' THEN 'array'
    WHEN jt IN ('BIGINT', 'UBIGINT') THEN 'bigint'
    WHEN jt = 'DOUBLE' THEN 'double'
    WHEN jt = 'VARCHAR' THEN 'string'
    WHEN jt = 'BOOLEAN' THEN 'boolean'
    WHEN jt = 'NULL' THEN 'null'
    ELSE lower(jt) END AS type,
  count(*) AS n_docs
FROM typed GROUP BY ALL
