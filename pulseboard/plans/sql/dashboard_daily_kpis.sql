-- Key daily metrics for [2025-06-01, 2026-06-01), idle days with zero counts.
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day
), fe AS (
  SELECT DISTINCT event_id, CAST(timezone('UTC', ts) AS DATE) AS day, user_id, lower(trim(action)) AS action
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
), m AS (
  SELECT DISTINCT msg_id, CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM message_actions
), f AS (
  SELECT day, count(DISTINCT user_id) AS feed_users, count(*) FILTER (WHERE action = 'view') AS views,
    count(*) FILTER (WHERE action = 'like') AS likes FROM fe GROUP BY day
), mm AS (SELECT day, count(DISTINCT user_id) AS messenger_users, count(*) AS messages FROM m GROUP BY day),
a AS (SELECT day, count(DISTINCT user_id) AS active_users FROM (SELECT day, user_id FROM fe UNION SELECT day, user_id FROM m) GROUP BY day),
n AS (SELECT CAST(timezone('UTC', registered_at) AS DATE) AS day, count(*) AS new_users FROM app_users GROUP BY 1),
o AS (SELECT CAST(timezone('UTC', purchased_at) AS DATE) AS day, count(*) AS orders, count(DISTINCT user_id) AS buyers
      FROM shop_orders GROUP BY 1)
SELECT d.day, CAST(coalesce(feed_users, 0) AS BIGINT) AS feed_users, CAST(coalesce(views, 0) AS BIGINT) AS views,
  CAST(coalesce(likes, 0) AS BIGINT) AS likes, likes / nullif(views, 0) AS ctr,
  CAST(coalesce(messenger_users, 0) AS BIGINT) AS messenger_users, CAST(coalesce(messages, 0) AS BIGINT) AS messages,
  CAST(coalesce(active_users, 0) AS BIGINT) AS active_users, CAST(coalesce(new_users, 0) AS BIGINT) AS new_users,
  CAST(coalesce(orders, 0) AS BIGINT) AS orders, CAST(coalesce(buyers, 0) AS BIGINT) AS buyers
FROM days d LEFT JOIN f USING (day) LEFT JOIN mm USING (day) LEFT JOIN a USING (day) LEFT JOIN n USING (day)
LEFT JOIN o USING (day)
