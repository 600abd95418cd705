WITH latest AS (
  SELECT * FROM contact_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd'), apps AS (
  WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid')
                             ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), docs AS (SELECT * FROM latest WHERE op <> 'd') SELECT * FROM docs
)
SELECT 'app_summary' AS spec_name, '20240701000000' AS commit_time, count(*) AS rows_written,
       least(max(updateTime), TIMESTAMPTZ '2024-07-01 00:00:00+00') AS mark FROM apps
UNION ALL
SELECT 'app_summary_cn', '20240701000000', count(*), least(max(updateTime), TIMESTAMPTZ '2024-07-01 00:00:00+00') FROM apps
UNION ALL
SELECT 'user_contact', '20240701000000', count(*), least(max(updateTime), TIMESTAMPTZ '2024-07-01 00:00:00+00') FROM docs
