WITH finished AS (
  SELECT DISTINCT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish'
), rows AS (
  SELECT h.* FROM contact_history h WHERE h._commit_time IN (SELECT commit_time FROM finished)
)
SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt FROM rows
