WITH finished AS (
  SELECT DISTINCT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish'
), rows AS (
  SELECT h.* FROM contact_history h WHERE h._commit_time IN (SELECT commit_time FROM finished)
), r0 AS (
  SELECT min(commit_time) AS r0 FROM (SELECT commit_time FROM finished ORDER BY commit_time DESC LIMIT 3)
), keep AS (
  SELECT rows.*, max(CASE WHEN _commit_time <= (SELECT r0 FROM r0) THEN _commit_time END)
                   OVER (PARTITION BY _record_key) AS last_before
  FROM rows
)
SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt FROM keep
WHERE _commit_time >= (SELECT r0 FROM r0) OR _commit_time = last_before
