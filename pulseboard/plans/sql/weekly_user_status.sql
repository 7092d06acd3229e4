-- Weekly new, retained, returning and gone users.
WITH fe AS (
  SELECT DISTINCT event_id, user_id, ts FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
), act AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week FROM fe
  UNION
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) FROM message_actions
), firsts AS (SELECT user_id, min(week) AS first_week FROM act GROUP BY user_id),
b AS (SELECT min(week) AS lo, max(week) + 7 AS hi FROM act),
weeks AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b)
SELECT w.week,
  CAST(count(DISTINCT CASE WHEN a.user_id IS NOT NULL AND f.first_week = w.week THEN a.user_id END) AS BIGINT) AS new,
  CAST(count(DISTINCT CASE WHEN a.user_id IS NOT NULL AND f.first_week < w.week AND p.user_id IS NOT NULL THEN a.user_id END) AS BIGINT) AS retained,
  CAST(count(DISTINCT CASE WHEN a.user_id IS NOT NULL AND f.first_week < w.week AND p.user_id IS NULL THEN a.user_id END) AS BIGINT) AS returning,
  CAST((SELECT count(*) FROM act x WHERE x.week = w.week - 7
        AND NOT EXISTS (SELECT 1 FROM act y WHERE y.user_id = x.user_id AND y.week = w.week)) AS BIGINT) AS gone
FROM weeks w
LEFT JOIN act a ON a.week = w.week
LEFT JOIN firsts f ON f.user_id = a.user_id
LEFT JOIN act p ON p.user_id = a.user_id AND p.week = w.week - 7
GROUP BY w.week
