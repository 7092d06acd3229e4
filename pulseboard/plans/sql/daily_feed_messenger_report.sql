-- The daily report for 2026-05-31 (run date 2026-06-01) with the values 1 and 7 days earlier.
WITH days AS (SELECT * FROM (VALUES (DATE '2026-05-31'), (DATE '2026-05-30'), (DATE '2026-05-24')) t(day)),
fe AS (
  SELECT DISTINCT event_id, CAST(timezone('UTC', ts) AS DATE) AS day, user_id, lower(trim(action)) AS action
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
), m AS (SELECT DISTINCT msg_id, CAST(timezone('UTC', ts) AS DATE) AS day, user_id, receiver_id FROM message_actions),
per AS (
  SELECT d.day,
    CAST((SELECT count(DISTINCT user_id) FROM fe WHERE fe.day = d.day) AS DOUBLE) AS active_users,
    CAST((SELECT count(*) FROM fe WHERE fe.day = d.day AND action = 'view') AS DOUBLE) AS views,
    CAST((SELECT count(*) FROM fe WHERE fe.day = d.day AND action = 'like') AS DOUBLE) AS likes,
    CAST((SELECT count(*) FROM m WHERE m.day = d.day) AS DOUBLE) AS messages,
    CAST((SELECT count(DISTINCT user_id) FROM m WHERE m.day = d.day) AS DOUBLE) AS senders,
    CAST((SELECT count(DISTINCT receiver_id) FROM m WHERE m.day = d.day) AS DOUBLE) AS receivers
  FROM days d
), lng AS (
  SELECT day, 'feed' AS product, 'active_users' AS metric, active_users AS value FROM per
  UNION ALL SELECT day, 'feed', 'views', views FROM per
  UNION ALL SELECT day, 'feed', 'likes', likes FROM per
  UNION ALL SELECT day, 'feed', 'ctr', likes / nullif(views, 0) FROM per
  UNION ALL SELECT day, 'messenger', 'messages', messages FROM per
  UNION ALL SELECT day, 'messenger', 'senders', senders FROM per
  UNION ALL SELECT day, 'messenger', 'receivers', receivers FROM per
  UNION ALL SELECT day, 'messenger', 'messages_per_sender', messages / nullif(senders, 0) FROM per
), w AS (
  SELECT product, metric, max(value) FILTER (WHERE day = DATE '2026-05-31') AS value,
    max(value) FILTER (WHERE day = DATE '2026-05-30') AS value_1d,
    max(value) FILTER (WHERE day = DATE '2026-05-24') AS value_7d
  FROM lng GROUP BY product, metric
)
SELECT DATE '2026-05-31' AS day, product, metric, value, value_1d, value_7d,
  value / nullif(value_1d, 0) - 1 AS change_1d, value / nullif(value_7d, 0) - 1 AS change_7d
FROM w
