WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), deleted AS (
  SELECT struct_extract(_id, 'oid') AS _id, appName, createTime, updateTime, type, source, appPackageName, _class
  FROM latest
  WHERE op <> 'd' AND (type = 3 AND updateTime < TIMESTAMPTZ '2024-03-01 00:00:00+00') IS NOT TRUE AND source IN ('0', '1', '2')
), to_update AS (
  SELECT min(_id) AS picked FROM deleted WHERE type IN (1, 2) AND createTime >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
), updated AS (
  SELECT * REPLACE (if(_id = picked, NULL, appName) AS appName, if(_id = picked, '9', source) AS source) FROM deleted, to_update
), to_replace AS (
  SELECT min(_id) AS replaced FROM updated WHERE updateTime IS NULL OR appName IS NULL
), renewed AS (
  SELECT _id, if(_id = replaced, NULL, appName) AS appName, if(_id = replaced, NULL, createTime) AS createTime,
    if(_id = replaced, NULL, updateTime) AS updateTime, if(_id = replaced, 0, type) AS type, if(_id = replaced, '0', source) AS source,
    if(_id = replaced, NULL, appPackageName) AS appPackageName, if(_id = replaced, NULL, _class) AS _class
  FROM updated, to_replace
)
SELECT * FROM renewed
WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM renewed WHERE appPackageName LIKE 'com.%' AND type IS DISTINCT FROM 0)
