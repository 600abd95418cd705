WITH versions AS (
  SELECT _id.oid AS _id, captured_at, updateTime, op FROM contact_versions WHERE _id.oid IS NOT NULL
), runs AS (
  SELECT DISTINCT commit_time, mode, range_begin, range_end
  FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish'
), changes AS (
  SELECT DISTINCT _id, captured_at, updateTime FROM versions WHERE op <> 'd' AND updateTime IS NOT NULL
)
SELECT c._id, c.captured_at, c.updateTime, r.commit_time, r.mode,
  c.captured_at <= r.range_end AND NOT EXISTS (
    SELECT 1 FROM versions v
    WHERE v._id = c._id AND v.captured_at > c.captured_at AND v.captured_at <= r.range_end) AS seen
FROM changes c JOIN runs r
  ON c.updateTime <= r.range_end AND (r.range_begin IS NULL OR c.updateTime >= r.range_begin)
