WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd'), target AS (
  SELECT struct_extract(_id, 'oid') AS _id, appName, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS createTime,
       strftime(updateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, type, source, appPackageName
FROM docs
), recent AS (
  SELECT * FROM (SELECT DISTINCT * FROM app_versions)
  WHERE captured_at > TIMESTAMPTZ '2024-04-01 00:00:00+00' AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
    AND op <> 'd' AND struct_extract(_id, 'oid') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY updateTime DESC NULLS LAST, captured_at DESC) = 1
), batch AS (
  SELECT struct_extract(_id, 'oid') AS _id, appName, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS createTime,
       strftime(updateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, type, source, appPackageName
FROM recent
)
SELECT * FROM target WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b._id = target._id)
UNION ALL SELECT * FROM batch
