-- Install, view, message and order within 30 days, per acquisition channel.
WITH u AS (
  SELECT user_id, coalesce(lower(trim(channel)), 'unknown') AS segment, registered_at AS t1 FROM app_users
  WHERE registered_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND registered_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
), s2 AS (
  SELECT u.user_id, t1, min(ts) AS t FROM u JOIN feed_actions f ON f.user_id = u.user_id AND lower(trim(action)) = 'view'
    AND ts > t1 AND ts <= t1 + INTERVAL 720 HOUR GROUP BY ALL
), s3 AS (
  SELECT s.user_id, t1, min(ts) AS t FROM s2 s JOIN message_actions m ON m.user_id = s.user_id
    AND ts > t AND ts <= t1 + INTERVAL 720 HOUR GROUP BY s.user_id, t1
), s4 AS (
  SELECT DISTINCT s.user_id FROM s3 s JOIN shop_orders o ON o.user_id = s.user_id
    AND lower(trim(status)) NOT IN ('canceled', 'unavailable') AND purchased_at > t AND purchased_at <= t1 + INTERVAL 720 HOUR
), n AS (
  SELECT segment, [count(*), count(s2.user_id), count(s3.user_id), count(s4.user_id)] AS n
  FROM u LEFT JOIN s2 USING (user_id) LEFT JOIN s3 USING (user_id) LEFT JOIN s4 USING (user_id) GROUP BY segment
), l AS (SELECT segment, unnest([1, 2, 3, 4]) AS step, n FROM n),
d AS (SELECT segment, step, n[step] AS users, n[greatest(step - 1, 1)] AS prev, n[1] AS installs FROM l)
SELECT segment, step, ['install', 'view', 'message', 'order'][step] AS name, users,
  CASE WHEN step = 1 THEN 1.0 ELSE users / nullif(prev, 0) END::DOUBLE AS step_conversion, users / installs AS overall_conversion,
  prev > users AND row_number() OVER (PARTITION BY segment ORDER BY prev - users DESC, step) = 1 AS largest_drop
FROM d
