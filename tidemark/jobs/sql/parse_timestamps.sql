SELECT _commit_time, _record_key,
       CASE WHEN regexp_full_match(createTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN timezone('UTC', try_strptime(createTime, '%Y-%m-%d %H:%M:%S.%g')) END AS createTime,
       CASE WHEN regexp_full_match(updateTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN timezone('UTC', try_strptime(updateTime, '%Y-%m-%d %H:%M:%S.%g')) END AS updateTime,
       CASE WHEN regexp_full_match(reportTime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
            THEN timezone('UTC', try_strptime(reportTime, '%Y-%m-%d %H:%M:%S.%g')) END AS reportTime
FROM contact_history
