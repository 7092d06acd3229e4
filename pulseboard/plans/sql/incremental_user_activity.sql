-- Lifetime activity of each user over both complete logs.
WITH a AS (
  SELECT DISTINCT event_id AS id, ts, user_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL SELECT DISTINCT msg_id, ts, user_id, 'message' FROM message_actions
)
SELECT user_id, min(timezone('UTC', ts)) AS first_active, max(timezone('UTC', ts)) AS last_active,
  count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS active_days, count(*) FILTER (WHERE action = 'view') AS views,
  count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'message') AS messages_sent
FROM a GROUP BY user_id
