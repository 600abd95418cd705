SELECT * FROM (SELECT DISTINCT * FROM contact_versions)
WHERE struct_extract(_id, 'oid') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                           ORDER BY updateTime DESC NULLS LAST, captured_at DESC) = 1
