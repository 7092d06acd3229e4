-- Key metrics per week and month for each combination of os, gender and channel; NULL is the total.
WITH activity AS (
  SELECT DISTINCT event_id AS id, ts, user_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL
  SELECT DISTINCT msg_id, ts, user_id, 'message' FROM message_actions
), profiled AS (
  SELECT a.*, CAST(timezone('UTC', ts) AS DATE) AS day, coalesce(lower(trim(u.os)), 'unknown') AS os,
    coalesce(lower(trim(u.gender)), 'unknown') AS gender, coalesce(lower(trim(u.channel)), 'unknown') AS channel
  FROM activity a LEFT JOIN app_users u USING (user_id)
), periods AS (
  SELECT *, 'week' AS grain, CAST(date_trunc('week', day) AS DATE) AS period FROM profiled
  UNION ALL
  SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM profiled
)
SELECT grain, period, os, gender, channel, count(DISTINCT user_id) AS active_users,
  count(DISTINCT user_id) FILTER (WHERE action <> 'message') AS feed_users,
  count(DISTINCT user_id) FILTER (WHERE action = 'message') AS senders,
  count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
  count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
  count(*) FILTER (WHERE action = 'message') AS messages
FROM periods GROUP BY grain, period, CUBE (os, gender, channel)
