WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), target AS (
  SELECT struct_extract(_id, 'oid') AS _id, appName, createTime, updateTime, type, source, appPackageName, _class
  FROM latest WHERE op <> 'd'
), reqs AS (
  SELECT DISTINCT ON (seq) * FROM app_requests WHERE op = 'replace_one' ORDER BY seq
), resolved AS (
  SELECT CASE WHEN match_id IN (SELECT _id FROM target) THEN match_id
              WHEN coalesce(upsert, false) AND doc_id IS NOT NULL THEN doc_id END AS k, *
  FROM reqs
), winners AS (
  SELECT * FROM resolved WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1
)
SELECT * FROM target WHERE _id NOT IN (SELECT k FROM winners)
UNION ALL
SELECT k, appName, createTime, updateTime, type, source, appPackageName, NULL FROM winners
