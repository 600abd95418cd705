WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), target AS (
  SELECT struct_extract(_id, 'oid') AS _id FROM latest WHERE op <> 'd'
), reqs AS (
  SELECT DISTINCT ON (seq) seq, doc_id FROM app_requests WHERE op = 'insert' ORDER BY seq
), judged AS (
  SELECT seq, doc_id,
    CASE WHEN doc_id IS NULL THEN 'null_doc_id'
         WHEN doc_id IN (SELECT _id FROM target) THEN 'key_exists'
         WHEN (SELECT count(*) FROM reqs o WHERE o.doc_id = r.doc_id) > 1 THEN 'repeated_doc_id' END AS reason
  FROM reqs r
)
SELECT seq, doc_id, reason FROM judged WHERE reason IS NOT NULL
