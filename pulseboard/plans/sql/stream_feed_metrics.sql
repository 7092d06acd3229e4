-- 15-minute feed metrics over the whole log: the state a drained stream must reach.
WITH fe AS (
  SELECT DISTINCT event_id, timezone('UTC', ts) AS t, user_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
)
SELECT time_bucket(INTERVAL 15 MINUTE, t) AS bucket_start, CAST(count(DISTINCT user_id) AS BIGINT) AS feed_users,
  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views, CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
  count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM fe GROUP BY 1
