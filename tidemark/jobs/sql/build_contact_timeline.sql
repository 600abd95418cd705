WITH stored AS (
  SELECT struct_extract(_id, 'oid') AS _id, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS createTime, deleted, mobile, name,
         strftime(updateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, userId,
         strftime(reportTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS reportTime, strftime(createTime AT TIME ZONE 'UTC', '%Y%m') AS dt, op, captured_at
  FROM contact_versions WHERE struct_extract(_id, 'oid') IS NOT NULL
), single AS (
  SELECT * FROM stored QUALIFY row_number() OVER (PARTITION BY _id, captured_at ORDER BY updateTime DESC NULLS LAST) = 1
), compared AS (
  SELECT *, row(op = 'd', createTime, deleted, mobile, name, updateTime, userId, reportTime) AS state,
         lag(state) OVER (PARTITION BY _id ORDER BY captured_at) AS before, row_number() OVER (PARTITION BY _id ORDER BY captured_at) AS place
  FROM single
), changed AS (
  SELECT *, lead(captured_at) OVER (PARTITION BY _id ORDER BY captured_at) AS valid_to FROM compared WHERE place = 1 OR state IS DISTINCT FROM before
)
SELECT _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt, captured_at AS valid_from, valid_to FROM changed WHERE op <> 'd'
