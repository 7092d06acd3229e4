-- Monthly active users per acquisition channel plus an 'all' row per month.
WITH fe AS (
  SELECT DISTINCT event_id, user_id, ts FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), act AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS period FROM fe
  UNION
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) FROM message_actions
), ch AS (
  SELECT a.period, a.user_id, coalesce(lower(trim(u.channel)), 'unknown') AS channel
  FROM act a LEFT JOIN app_users u ON a.user_id = u.user_id
)
SELECT period, channel, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users FROM ch GROUP BY period, channel
UNION ALL
SELECT period, 'all', CAST(count(DISTINCT user_id) AS BIGINT) FROM ch GROUP BY period
