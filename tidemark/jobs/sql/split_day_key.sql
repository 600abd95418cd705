SELECT DISTINCT substr(commit_time, 1, 8) AS day_key, substr(commit_time, 1, 4) AS year,
       CAST(substr(commit_time, 5, 2) AS INTEGER) AS month, CAST(substr(commit_time, 7, 2) AS INTEGER) AS day
FROM commit_log
