WITH finished AS (
  SELECT DISTINCT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish'
), rows AS (
  SELECT h.* FROM contact_history h WHERE h._commit_time IN (SELECT commit_time FROM finished)
)
SELECT count(*) AS n_rows FROM (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY _record_key ORDER BY _commit_time DESC) = 1)
