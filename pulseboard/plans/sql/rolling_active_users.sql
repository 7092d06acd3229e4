-- DAU, 7-day and 30-day trailing distinct users, stickiness and completeness flags.
WITH fe AS (
  SELECT DISTINCT event_id, user_id, ts FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
), act AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM fe
  UNION
  SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) FROM message_actions
), b AS (SELECT min(day) AS lo, max(day) AS hi FROM act),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT d.day,
  CAST((SELECT count(DISTINCT user_id) FROM act a WHERE a.day = d.day) AS BIGINT) AS dau,
  CAST((SELECT count(DISTINCT user_id) FROM act a WHERE a.day BETWEEN d.day - 6 AND d.day) AS BIGINT) AS wau,
  CAST((SELECT count(DISTINCT user_id) FROM act a WHERE a.day BETWEEN d.day - 29 AND d.day) AS BIGINT) AS mau,
  CAST((SELECT count(DISTINCT user_id) FROM act a WHERE a.day = d.day) AS DOUBLE)
    / nullif((SELECT count(DISTINCT user_id) FROM act a WHERE a.day BETWEEN d.day - 29 AND d.day), 0) AS stickiness,
  d.day - 6 >= (SELECT lo FROM b) AS complete_7,
  d.day - 29 >= (SELECT lo FROM b) AS complete_30
FROM days d
