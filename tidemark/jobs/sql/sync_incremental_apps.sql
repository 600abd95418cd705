WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd'), run1 AS (
  SELECT '20240401000000' AS _commit_time, struct_extract(_id, 'oid') AS _record_key, '' AS _partition_path,
       struct_extract(_id, 'oid') AS _id, appName, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS createTime,
       strftime(updateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, type, source, appPackageName
FROM docs
), mark AS (
  SELECT least(max(updateTime), TIMESTAMPTZ '2024-04-01 00:00:00+00') AS m FROM docs
), latest2 AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs2 AS (
  SELECT * FROM latest2 WHERE op <> 'd'
    AND updateTime BETWEEN (SELECT m FROM mark) AND TIMESTAMPTZ '2024-07-01 00:00:00+00'
), run2 AS (
  SELECT '20240701000000' AS _commit_time, struct_extract(_id, 'oid') AS _record_key, '' AS _partition_path,
       struct_extract(_id, 'oid') AS _id, appName, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS createTime,
       strftime(updateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, type, source, appPackageName
FROM docs2
)
SELECT * FROM run1 WHERE NOT EXISTS (SELECT 1 FROM run2 WHERE run2._id = run1._id)
UNION ALL SELECT * FROM run2
