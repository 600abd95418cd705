WITH latest AS (
  SELECT * FROM contact_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL
    AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd')
SELECT DISTINCT CAST(updateTime AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(CAST(updateTime AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC' AS day_begin,
       (CAST(CAST(updateTime AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) + INTERVAL 86399999 MILLISECOND) AT TIME ZONE 'UTC' AS day_end
FROM docs WHERE updateTime IS NOT NULL
