WITH latest AS (
  SELECT * FROM app_versions
  WHERE struct_extract(_id, 'oid') IS NOT NULL AND captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY struct_extract(_id, 'oid') ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), target AS (
  SELECT struct_extract(_id, 'oid') AS _id, appName, createTime, updateTime, type, source, appPackageName, _class
  FROM latest WHERE op <> 'd'
), reqs AS (
  SELECT DISTINCT ON (seq) * FROM app_requests WHERE op = 'update_one' ORDER BY seq
), resolved AS (
  SELECT r.*,
    CASE WHEN r.match_id IS NOT NULL THEN (SELECT t._id FROM target t WHERE t._id = r.match_id)
         ELSE (SELECT min(t._id) FROM target t WHERE t.appPackageName = r.match_package) END AS k
  FROM reqs r
), per_field AS (
  SELECT k, f, arg_max(val, seq) AS val FROM (
    SELECT k, seq, 'appName' AS f, {'v': appName::VARCHAR} AS val, set_fields FROM resolved
    UNION ALL SELECT k, seq, 'createTime', {'v': createTime::VARCHAR}, set_fields FROM resolved
    UNION ALL SELECT k, seq, 'updateTime', {'v': updateTime::VARCHAR}, set_fields FROM resolved
    UNION ALL SELECT k, seq, 'type', {'v': type::VARCHAR}, set_fields FROM resolved
    UNION ALL SELECT k, seq, 'source', {'v': source::VARCHAR}, set_fields FROM resolved
    UNION ALL SELECT k, seq, 'appPackageName', {'v': appPackageName::VARCHAR}, set_fields FROM resolved
  ) x WHERE k IS NOT NULL AND list_contains(set_fields, f)
  GROUP BY k, f
), pick AS (
  SELECT k,
    max(val) FILTER (f = 'appName') AS s_appName,
    max(val) FILTER (f = 'createTime') AS s_createTime,
    max(val) FILTER (f = 'updateTime') AS s_updateTime,
    max(val) FILTER (f = 'type') AS s_type,
    max(val) FILTER (f = 'source') AS s_source,
    max(val) FILTER (f = 'appPackageName') AS s_appPackageName
  FROM per_field GROUP BY k
)
SELECT t._id,
  CASE WHEN p.s_appName IS NOT NULL THEN p.s_appName.v ELSE t.appName END AS appName,
  CASE WHEN p.s_createTime IS NOT NULL THEN p.s_createTime.v::TIMESTAMPTZ ELSE t.createTime END AS createTime,
  CASE WHEN p.s_updateTime IS NOT NULL THEN p.s_updateTime.v::TIMESTAMPTZ ELSE t.updateTime END AS updateTime,
  CASE WHEN p.s_type IS NOT NULL THEN p.s_type.v::INTEGER ELSE t.type END AS type,
  CASE WHEN p.s_source IS NOT NULL THEN p.s_source.v ELSE t.source END AS source,
  CASE WHEN p.s_appPackageName IS NOT NULL THEN p.s_appPackageName.v ELSE t.appPackageName END AS appPackageName,
  t._class
FROM target t LEFT JOIN pick p ON t._id = p.k
