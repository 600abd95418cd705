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
  SELECT struct_extract(_id, 'oid') AS _id, strftime(createTime AT TIME ZONE 'UTC', '%Y%m') AS new_dt FROM recent
)
SELECT b._id,
       CASE WHEN t._record_key IS NULL THEN 'insert' WHEN t.dt IS DISTINCT FROM b.new_dt THEN 'move' ELSE 'update' END AS change,
       t.dt AS old_dt, b.new_dt
FROM batch b LEFT JOIN base t ON t._id = b._id
