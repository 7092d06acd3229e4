-- Install -> view -> like -> purchase within 72 hours for users installing in [2025-01-01, 2026-06-01).
WITH u AS (
  SELECT user_id, registered_at, registered_at + INTERVAL 72 HOUR AS deadline FROM app_users
  WHERE registered_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND registered_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), fe AS (
  SELECT DISTINCT event_id, ts, user_id, lower(trim(action)) AS action FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), v AS (
  SELECT u.*, (SELECT min(ts) FROM fe WHERE fe.user_id = u.user_id AND action = 'view' AND ts > u.registered_at
    AND ts <= u.deadline) AS view_ts FROM u
), l AS (
  SELECT v.*, (SELECT min(ts) FROM fe WHERE fe.user_id = v.user_id AND action = 'like' AND ts > v.view_ts
    AND ts <= v.deadline) AS like_ts FROM v
), p AS (
  SELECT l.*, (SELECT min(purchased_at) FROM shop_orders o WHERE o.user_id = l.user_id
    AND lower(trim(o.status)) NOT IN ('canceled', 'unavailable') AND purchased_at > l.like_ts
    AND purchased_at <= l.deadline) AS buy_ts FROM l
), c AS (
  SELECT count(*) AS s1, count(view_ts) AS s2, count(like_ts) AS s3, count(buy_ts) AS s4 FROM p
)
SELECT 1 AS step, 'install' AS name, CAST(s1 AS BIGINT) AS users, 1.0 AS step_conversion, s1 / nullif(s1, 0) AS overall_conversion FROM c
UNION ALL SELECT 2, 'view', CAST(s2 AS BIGINT), s2 / nullif(s1, 0), s2 / nullif(s1, 0) FROM c
UNION ALL SELECT 3, 'like', CAST(s3 AS BIGINT), s3 / nullif(s2, 0), s3 / nullif(s1, 0) FROM c
UNION ALL SELECT 4, 'purchase', CAST(s4 AS BIGINT), s4 / nullif(s3, 0), s4 / nullif(s1, 0) FROM c
