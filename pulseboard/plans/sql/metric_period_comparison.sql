-- Daily feed active users in [2025-06-01, 2026-06-01) with the values 1 and 7 days earlier.
WITH dau AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT user_id) AS dau FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like') GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day
), j AS (
  SELECT d.day, coalesce(a.dau, 0) AS dau, coalesce(b.dau, 0) AS dau_1d, coalesce(c.dau, 0) AS dau_7d
  FROM days d LEFT JOIN dau a ON a.day = d.day LEFT JOIN dau b ON b.day = d.day - 1 LEFT JOIN dau c ON c.day = d.day - 7
)
SELECT day, CAST(dau AS BIGINT) AS dau, CAST(dau_1d AS BIGINT) AS dau_1d, CAST(dau_7d AS BIGINT) AS dau_7d,
  dau / nullif(dau_1d, 0) - 1 AS change_1d, dau / nullif(dau_7d, 0) - 1 AS change_7d
FROM j
