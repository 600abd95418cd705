SELECT table_name, max(commit_time) AS commit_time FROM commit_log WHERE event = 'finish' GROUP BY table_name
