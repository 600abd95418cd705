SELECT DISTINCT * FROM contact_versions
WHERE struct_extract(_id, 'oid') IS NOT NULL
  AND regexp_full_match(struct_extract(_id, 'oid'), '[0-9a-f]{24}')
  AND NOT (op <> 'd' AND updateTime IS NULL)
  AND NOT coalesce(updateTime > captured_at, false)
