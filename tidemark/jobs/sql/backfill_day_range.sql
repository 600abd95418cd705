WITH latest AS (
  SELECT * FROM contact_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd'), finished AS (
  SELECT DISTINCT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish'
), base AS (
  SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt FROM contact_history WHERE _commit_time IN (SELECT commit_time FROM finished)
  QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
), days AS (
  SELECT *, CAST(date_diff('day', DATE '2024-03-01', CAST(updateTime AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS i FROM docs
  WHERE updateTime >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND updateTime < TIMESTAMPTZ '2024-03-11 00:00:00+00'
), stored AS (
  SELECT CAST(20240701000001 + i AS VARCHAR) AS _commit_time, struct_extract(_id, 'oid') AS _record_key,
       coalesce(strftime(createTime AT TIME ZONE 'UTC', '%Y%m'), 'default') AS _partition_path,
       struct_extract(_id, 'oid') AS _id, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS createTime, deleted, mobile, name,
       strftime(updateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, userId, strftime(reportTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS reportTime,
       strftime(createTime AT TIME ZONE 'UTC', '%Y%m') AS dt
FROM days
), batch AS (SELECT * FROM stored)
SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt FROM batch
UNION ALL
SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt FROM base WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b._record_key = base._record_key)
