-- One row per app user with feed views, likes and CTR in [2025-06-01, 2026-06-01).
WITH fe AS (
  SELECT DISTINCT event_id, user_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
    AND ts >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), per AS (
  SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
  FROM fe GROUP BY user_id
)
SELECT u.user_id, u.exp_group, CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
  likes / nullif(views, 0) AS ctr
FROM app_users u LEFT JOIN per p ON p.user_id = u.user_id
