WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), target AS (
  SELECT struct_extract(_id, 'oid') AS _id, appName, createTime, updateTime, type, source, appPackageName, _class
  FROM latest WHERE op <> 'd'
), reqs AS (
  SELECT DISTINCT ON (seq) * FROM app_requests WHERE op = 'insert' ORDER BY seq
), accepted AS (
  SELECT * FROM reqs r
  WHERE doc_id IS NOT NULL
    AND doc_id NOT IN (SELECT _id FROM target)
    AND (SELECT count(*) FROM reqs o WHERE o.doc_id = r.doc_id) = 1
)
SELECT * FROM target
UNION ALL
SELECT doc_id, appName, createTime, updateTime, type, source, appPackageName, NULL FROM accepted
