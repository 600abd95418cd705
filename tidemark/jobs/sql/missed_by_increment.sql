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
), mark AS (
  SELECT max(CASE WHEN regexp_full_match(updateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN timezone('UTC', try_strptime(updateTime, '%Y-%m-%d %H:%M:%S.%g')) END) AS m FROM contact_history
  WHERE _commit_time = (SELECT max(commit_time) FROM finished)
), last_end AS (
  SELECT range_end AS e FROM commit_log
  WHERE table_name = 'user_contact' AND event = 'finish' AND commit_time = (SELECT max(commit_time) FROM finished)
)
SELECT struct_extract(_id, 'oid') AS _id, updateTime, captured_at,
       struct_extract(_id, 'oid') IN (SELECT _record_key FROM base) AS in_table
FROM docs
WHERE captured_at > (SELECT e FROM last_end) AND (updateTime IS NULL OR updateTime < (SELECT m FROM mark))
