WITH stored AS (
  SELECT struct_extract(_id, 'oid') AS _id, strftime(createTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS createTime, deleted, mobile, name,
         strftime(updateTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS updateTime, userId,
         strftime(reportTime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS reportTime, strftime(createTime AT TIME ZONE 'UTC', '%Y%m') AS dt, op, captured_at
  FROM contact_versions WHERE struct_extract(_id, 'oid') IS NOT NULL
), earlier AS (
  SELECT * FROM stored WHERE captured_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
), later AS (
  SELECT * FROM stored WHERE captured_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY captured_at DESC, updateTime DESC NULLS LAST) = 1
)
SELECT CASE WHEN EXISTS (
         SELECT 1 FROM earlier e WHERE e._id = l._id AND e.op <> 'd'
           AND row(e.createTime, e.deleted, e.mobile, e.name, e.updateTime, e.userId, e.reportTime)
               IS NOT DISTINCT FROM row(l.createTime, l.deleted, l.mobile, l.name, l.updateTime, l.userId, l.reportTime)
       ) THEN '20240401000000' ELSE '20240701000000' END AS _commit_time,
       _id AS _record_key, coalesce(dt, 'default') AS _partition_path, _id, createTime, deleted, mobile, name, updateTime, userId, reportTime, dt
FROM later l WHERE op <> 'd'
