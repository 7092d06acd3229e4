-- Weekly retention by install week.
WITH fe AS (
  SELECT DISTINCT event_id, user_id, ts FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
), act AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week FROM fe
  UNION
  SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) FROM message_actions
), last AS (SELECT max(week) AS last_week FROM act),
coh AS (SELECT user_id, CAST(date_trunc('week', timezone('UTC', registered_at)) AS DATE) AS cohort_week FROM app_users),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM coh GROUP BY cohort_week),
spine AS (
  SELECT s.cohort_week, s.cohort_size, unnest(range(0, CAST((l.last_week - s.cohort_week) / 7 AS INTEGER) + 1)) AS age
  FROM sizes s, last l WHERE s.cohort_week <= l.last_week
), actv AS (
  SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS age, count(*) AS active_users
  FROM act a JOIN coh c ON a.user_id = c.user_id WHERE a.week >= c.cohort_week GROUP BY 1, 2
)
SELECT s.cohort_week, CAST(s.age AS INTEGER) AS age, CAST(s.cohort_size AS BIGINT) AS cohort_size,
  CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users,
  coalesce(a.active_users, 0) / s.cohort_size AS retention
FROM spine s LEFT JOIN actv a ON a.cohort_week = s.cohort_week AND a.age = s.age
