-- Daily feed and messenger counts sliced by gender, age and OS over [2025-06-01, 2026-06-01).
WITH fe AS (
  SELECT DISTINCT event_id, ts, user_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
    AND ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), m AS (
  SELECT DISTINCT msg_id, ts, user_id, receiver_id FROM message_actions
  WHERE ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), parts AS (
  SELECT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) FILTER (WHERE action = 'view') AS views,
    count(*) FILTER (WHERE action = 'like') AS likes, 0 AS ms, 0 AS mr, 0 AS us, 0 AS ur FROM fe GROUP BY 1, 2
  UNION ALL
  SELECT user_id, CAST(timezone('UTC', ts) AS DATE), 0, 0, count(*), 0, count(DISTINCT receiver_id), 0 FROM m GROUP BY 1, 2
  UNION ALL
  SELECT receiver_id, CAST(timezone('UTC', ts) AS DATE), 0, 0, 0, count(*), 0, count(DISTINCT user_id) FROM m
  WHERE receiver_id IS NOT NULL GROUP BY 1, 2
), ud AS (
  SELECT user_id, day, sum(views) AS views, sum(likes) AS likes, sum(ms) AS ms, sum(mr) AS mr, sum(us) AS us, sum(ur) AS ur
  FROM parts GROUP BY 1, 2
), j AS (
  SELECT ud.*, coalesce(u.gender, 'unknown') AS g, coalesce(CAST(u.age AS VARCHAR), 'unknown') AS a,
    coalesce(lower(trim(u.os)), 'unknown') AS o
  FROM ud LEFT JOIN app_users u ON u.user_id = ud.user_id
), x AS (
  SELECT day, 'gender' AS dimension, g AS dimension_value, * EXCLUDE (day, g, a, o, user_id) FROM j
  UNION ALL SELECT day, 'age', a, * EXCLUDE (day, g, a, o, user_id) FROM j
  UNION ALL SELECT day, 'os', o, * EXCLUDE (day, g, a, o, user_id) FROM j
)
SELECT day, dimension, dimension_value, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
  CAST(sum(ms) AS BIGINT) AS messages_sent, CAST(sum(mr) AS BIGINT) AS messages_received,
  CAST(sum(us) AS BIGINT) AS users_sent, CAST(sum(ur) AS BIGINT) AS users_received
FROM x GROUP BY 1, 2, 3
