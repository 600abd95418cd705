WITH stored AS (
  SELECT DISTINCT _record_key FROM contact_history
  WHERE _commit_time IN (SELECT commit_time FROM commit_log WHERE table_name = 'user_contact' AND event = 'finish')
)
SELECT DISTINCT struct_extract(_id, 'oid') AS _id, struct_extract(_id, 'oid') IN (SELECT _record_key FROM stored) AS maybe_present
FROM contact_versions WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
