-- Daily feed metrics per client OS and for 'all'.
WITH fe AS (
  SELECT DISTINCT event_id, ts, user_id, lower(trim(action)) AS action, coalesce(lower(trim(os)), 'unknown') AS os
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
), e AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, * FROM fe)
SELECT day, os, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
  count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM e GROUP BY day, os
UNION ALL
SELECT day, 'all', CAST(count(DISTINCT user_id) AS BIGINT),
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT),
  CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT),
  count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0)
FROM e GROUP BY day
