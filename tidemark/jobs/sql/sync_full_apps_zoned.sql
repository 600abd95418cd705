WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd')
SELECT '20240701000000' AS _commit_time, struct_extract(_id, 'oid') AS _record_key, coalesce(strftime(createTime AT TIME ZONE 'Asia/Shanghai', '%Y%m'), 'default') AS _partition_path,
       struct_extract(_id, 'oid') AS _id, appName, strftime(createTime AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d %H:%M:%S.%g') AS createTime,
       strftime(updateTime AT TIME ZONE 'Asia/Shanghai', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, type, source, appPackageName, strftime(createTime AT TIME ZONE 'Asia/Shanghai', '%Y%m') AS dt
FROM docs
