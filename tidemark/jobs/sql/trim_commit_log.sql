WITH ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY commit_time DESC) AS r,
         count(DISTINCT commit_time) OVER (PARTITION BY table_name) AS n
  FROM commit_log
)
SELECT commit_time, table_name, mode, event, range_begin, range_end, logged_at
FROM ranked WHERE n <= 8 OR r <= 5
