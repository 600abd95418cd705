WITH counted AS (
  SELECT *, count(*) AS copies FROM contact_versions GROUP BY ALL
), flagged AS (
  SELECT struct_extract(_id, 'oid') AS oid, captured_at, op, copies,
    list_filter([
      CASE WHEN struct_extract(_id, 'oid') IS NULL THEN 'null_key' END,
      CASE WHEN struct_extract(_id, 'oid') IS NOT NULL
                AND NOT regexp_full_match(struct_extract(_id, 'oid'), '[0-9a-f]{24}') THEN 'bad_key' END,
      CASE WHEN op <> 'd' AND updateTime IS NULL THEN 'null_update_time' END,
      CASE WHEN updateTime > captured_at THEN 'future_update_time' END,
      CASE WHEN copies > 1 THEN 'replayed' END], lambda x: x IS NOT NULL) AS reasons
  FROM counted
)
SELECT oid, captured_at, op, reasons, copies FROM flagged WHERE len(reasons) > 0
