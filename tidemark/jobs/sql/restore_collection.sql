WITH latest AS (
  SELECT * FROM contact_history
  WHERE _commit_time IN (SELECT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish')
  QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
)
SELECT {'oid': _id} AS _id,
  try_strptime(createTime, '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC' AS createTime, deleted, mobile, name,
  try_strptime(updateTime, '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC' AS updateTime, userId,
  try_strptime(reportTime, '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC' AS reportTime
FROM latest
