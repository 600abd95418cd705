WITH latest AS (
  SELECT * FROM contact_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL
    AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd')
, days AS (
  SELECT DISTINCT CAST(updateTime AT TIME ZONE 'Asia/Shanghai' AS DATE) AS d FROM docs WHERE updateTime IS NOT NULL
)
SELECT strftime(d, '%Y%m%d') AS day_key,
       strftime((CAST(d AS TIMESTAMP) - INTERVAL 8 HOUR), '%Y-%m-%dT%H:%M:%S.%g+0000') AS begin_utc,
       strftime((CAST(d AS TIMESTAMP) - INTERVAL 8 HOUR + INTERVAL 86399999 MILLISECOND), '%Y-%m-%dT%H:%M:%S.%g+0000') AS end_utc
FROM days
