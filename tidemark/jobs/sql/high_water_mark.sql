WITH last AS (
  SELECT max(commit_time) AS commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish'
)
SELECT last.commit_time,
       max(CASE WHEN regexp_full_match(h.updateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN timezone('UTC', try_strptime(h.updateTime, '%Y-%m-%d %H:%M:%S.%g')) END) AS mark
FROM last LEFT JOIN contact_history h ON h._commit_time = last.commit_time
GROUP BY last.commit_time
