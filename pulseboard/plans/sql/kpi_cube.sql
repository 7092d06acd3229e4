-- Daily feed metrics for every combination of OS and gender values and totals.
WITH fe AS (
  SELECT DISTINCT event_id, ts, user_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), e AS (
  SELECT CAST(timezone('UTC', f.ts) AS DATE) AS day, f.user_id, f.action,
    coalesce(lower(trim(u.os)), 'unknown') AS os, coalesce(u.gender, 'unknown') AS gender
  FROM fe f LEFT JOIN app_users u ON f.user_id = u.user_id
)
SELECT day, os, gender, grouping(os) = 1 AS os_total, grouping(gender) = 1 AS gender_total,
  CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
  count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM e GROUP BY GROUPING SETS ((day, os, gender), (day, os), (day, gender), (day))
