-- Weekly retention in the feed by install week and profile OS, for the weeks that the log spans.
WITH act AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), coh AS (
  SELECT user_id, lower(trim(os)) AS os, CAST(date_trunc('week', timezone('UTC', registered_at)) AS DATE) AS cohort_week
  FROM app_users
), weeks AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM act
), sizes AS (SELECT cohort_week, os, count(*) AS cohort_size FROM coh GROUP BY ALL), active AS (
  SELECT cohort_week, os, week, count(*) AS active_users FROM act JOIN coh USING (user_id) GROUP BY ALL
)
SELECT s.cohort_week, s.os, CAST((w.week - s.cohort_week) / 7 AS INTEGER) AS age, s.cohort_size,
  coalesce(a.active_users, 0) AS active_users, coalesce(a.active_users, 0) / s.cohort_size AS retention
FROM sizes s JOIN weeks w ON w.week >= s.cohort_week
LEFT JOIN active a ON a.cohort_week = s.cohort_week AND a.os = s.os AND a.week = w.week
