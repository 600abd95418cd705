WITH finished AS (
  SELECT * FROM contact_history
  WHERE _commit_time IN (SELECT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish')
), f AS (
  SELECT * FROM finished WHERE _commit_time > '20240201000000' AND _commit_time <= '20240301000000'
  QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
), m AS (
  SELECT * FROM finished WHERE _commit_time > '20240301000000' AND _commit_time <= '20240401000000'
  QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
)
SELECT m._record_key, m.userId, m.name, f._commit_time AS old_commit, f.mobile AS old_mobile,
  m._commit_time AS new_commit, m.mobile AS new_mobile
FROM f JOIN m USING (_record_key) WHERE f.mobile IS DISTINCT FROM m.mobile
