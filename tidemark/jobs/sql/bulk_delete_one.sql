WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), target AS (
  SELECT struct_extract(_id, 'oid') AS _id, appName, createTime, updateTime, type, source, appPackageName, _class
  FROM latest WHERE op <> 'd'
), reqs AS (
  SELECT DISTINCT ON (seq) * FROM app_requests WHERE op = 'delete_one' ORDER BY seq
), by_pkg AS (
  SELECT match_package, count(*) AS r FROM reqs
  WHERE match_id IS NULL AND match_package IS NOT NULL GROUP BY match_package
), picked_pkg AS (
  SELECT t._id FROM target t JOIN by_pkg p ON t.appPackageName = p.match_package
  QUALIFY row_number() OVER (PARTITION BY t.appPackageName ORDER BY t._id) <= p.r
), picked AS (
  SELECT _id FROM picked_pkg
  UNION SELECT match_id FROM reqs WHERE match_id IS NOT NULL
)
SELECT * FROM target WHERE _id NOT IN (SELECT _id FROM picked WHERE _id IS NOT NULL)
