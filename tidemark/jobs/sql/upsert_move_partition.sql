WITH finished AS (
  SELECT DISTINCT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish'
), base AS (
  SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt FROM contact_history WHERE _commit_time IN (SELECT commit_time FROM finished)
  QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
), recent AS (
  SELECT * FROM (SELECT DISTINCT * FROM contact_versions)
  WHERE captured_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND op <> 'd' AND struct_extract(_id, 'oid') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY updateTime DESC NULLS LAST, captured_at DESC) = 1
), batch AS (
  SELECT '20240701000000' AS _commit_time, struct_extract(_id, 'oid') AS _record_key,
       coalesce(strftime(createTime AT TIME ZONE 'UTC', '%Y%m'), 'default') AS _partition_path,
       struct_extract(_id, 'oid') AS _id, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS createTime, deleted, mobile, name,
       strftime(updateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, userId, strftime(reportTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS reportTime,
       strftime(createTime AT TIME ZONE 'UTC', '%Y%m') AS dt
FROM recent
)
SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt FROM batch
UNION ALL
SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt FROM base WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b._record_key = base._record_key)
