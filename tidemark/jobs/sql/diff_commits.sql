WITH finished AS (
  SELECT DISTINCT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish'
), rows AS (
  SELECT h.* FROM contact_history h WHERE h._commit_time IN (SELECT commit_time FROM finished)
), at_b AS (
  SELECT _record_key, _commit_time AS old_commit, dt AS old_dt FROM rows WHERE _commit_time <= '20240301000000'
  QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
), at_e AS (
  SELECT _record_key, _commit_time AS new_commit, dt AS new_dt FROM rows WHERE _commit_time <= '20240401000000'
  QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1
)
SELECT e._record_key,
       CASE WHEN b._record_key IS NULL THEN 'insert'
            WHEN b.old_dt IS DISTINCT FROM e.new_dt THEN 'move' ELSE 'update' END AS change,
       b.old_dt, e.new_dt, b.old_commit, e.new_commit
FROM at_e e LEFT JOIN at_b b USING (_record_key)
WHERE e.new_commit > '20240301000000'
