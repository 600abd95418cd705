SELECT _commit_time, _record_key, _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt
FROM contact_history WHERE _record_key NOT IN (SELECT _record_key FROM contact_history WHERE userId = 1)
