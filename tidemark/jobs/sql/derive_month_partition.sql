WITH latest AS (
  SELECT * FROM contact_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL
    AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd')
SELECT struct_extract(_id, 'oid') AS _id, createTime,
       strftime(createTime AT TIME ZONE 'UTC', '%Y%m') AS dt,
       strftime(createTime AT TIME ZONE 'Asia/Shanghai', '%Y%m') AS dt_shanghai
FROM docs
