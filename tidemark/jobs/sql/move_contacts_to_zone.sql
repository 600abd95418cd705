WITH moved AS (
  SELECT * REPLACE (
    coalesce(strftime(try_strptime(createTime, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S.%g'), createTime) AS createTime,
    coalesce(strftime(try_strptime(updateTime, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S.%g'), updateTime) AS updateTime,
    coalesce(strftime(try_strptime(reportTime, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S.%g'), reportTime) AS reportTime,
    CASE WHEN try_strptime(createTime, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
      THEN strftime(try_strptime(createTime, '%Y-%m-%d %H:%M:%S.%g') + INTERVAL 8 HOUR, '%Y%m')
      WHEN createTime IS NOT NULL THEN dt END AS dt)
  FROM contact_history
)
SELECT _commit_time, _record_key, coalesce(dt, 'default') AS _partition_path, _id,
  createTime, deleted, mobile, name, updateTime, userId, reportTime, dt
FROM moved
