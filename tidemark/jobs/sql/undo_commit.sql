WITH finished AS (
  SELECT * FROM contact_history
  WHERE _commit_time IN (SELECT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish')
), latest AS (
  SELECT * FROM finished QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
), earlier AS (
  SELECT * FROM finished WHERE _commit_time < '20240409000000'
  QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
)
SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt
FROM latest WHERE _commit_time <> '20240409000000'
UNION ALL
SELECT '20240501000000', _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt
FROM earlier WHERE _record_key IN (SELECT _record_key FROM latest WHERE _commit_time = '20240409000000')
