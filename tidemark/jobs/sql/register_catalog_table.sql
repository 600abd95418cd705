WITH finished AS (
  SELECT DISTINCT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish'
), base AS (
  SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt FROM contact_history WHERE _commit_time IN (SELECT commit_time FROM finished)
  QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
)
SELECT dt, count(*) AS n_rows FROM base GROUP BY dt
