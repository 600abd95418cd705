WITH latest AS (
  SELECT * FROM contact_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL
    AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd')
SELECT '20240315' AS day, count(*) AS n_docs FROM docs
WHERE updateTime >= TIMESTAMPTZ '2024-03-15 00:00:00+00' AND updateTime < TIMESTAMPTZ '2024-03-16 00:00:00+00'
