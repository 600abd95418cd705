WITH commits AS (
  SELECT commit_time, max(mode) AS mode
  FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish' GROUP BY ALL
), written AS (
  SELECT h._commit_time, h._record_key, h.dt FROM contact_history h JOIN commits c ON c.commit_time = h._commit_time
), compared AS (
  SELECT w._commit_time, p._commit_time AS earlier, w.dt, p.dt AS earlier_dt
  FROM written w ASOF LEFT JOIN written p ON p._record_key = w._record_key AND p._commit_time < w._commit_time
), counts AS (
  SELECT commit_time, mode, count(_commit_time) AS n_written,
    count(*) FILTER (_commit_time IS NOT NULL AND earlier IS NULL) AS n_inserted,
    count(*) FILTER (earlier IS NOT NULL AND dt IS NOT DISTINCT FROM earlier_dt) AS n_updated,
    count(*) FILTER (earlier IS NOT NULL AND dt IS DISTINCT FROM earlier_dt) AS n_moved
  FROM commits LEFT JOIN compared ON commit_time = _commit_time GROUP BY ALL
)
SELECT c.*, (SELECT count(DISTINCT _record_key) FROM written WHERE _commit_time <= c.commit_time) AS n_rows FROM counts c
