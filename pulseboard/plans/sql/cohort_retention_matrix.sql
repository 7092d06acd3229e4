-- Cohort-by-age retention grid of shop buyers, ages 0 to 12.
WITH co AS (
  SELECT user_id, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month FROM shop_orders
  WHERE approved_at IS NOT NULL AND lower(trim(status)) NOT IN ('canceled', 'unavailable')
), first AS (SELECT user_id, min(month) AS cohort FROM co GROUP BY user_id),
lim AS (SELECT max(month) AS last FROM co),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort),
act AS (
  SELECT f.cohort, date_diff('month', f.cohort, co.month) AS age, count(DISTINCT co.user_id) AS n
  FROM co JOIN first f USING (user_id) GROUP BY 1, 2
), cell AS (
  SELECT s.cohort, s.cohort_size, g.age,
    CASE WHEN s.cohort + to_months(CAST(g.age AS INTEGER)) > l.last THEN NULL
         ELSE coalesce(a.n, 0) / s.cohort_size END AS r
  FROM sizes s CROSS JOIN lim l CROSS JOIN (SELECT unnest(range(0, 13)) AS age) g
  LEFT JOIN act a ON a.cohort = s.cohort AND a.age = g.age
)
SELECT cohort, CAST(cohort_size AS BIGINT) AS cohort_size,
  max(r) FILTER (WHERE age = 0) AS m0, max(r) FILTER (WHERE age = 1) AS m1, max(r) FILTER (WHERE age = 2) AS m2,
  max(r) FILTER (WHERE age = 3) AS m3, max(r) FILTER (WHERE age = 4) AS m4, max(r) FILTER (WHERE age = 5) AS m5,
  max(r) FILTER (WHERE age = 6) AS m6, max(r) FILTER (WHERE age = 7) AS m7, max(r) FILTER (WHERE age = 8) AS m8,
  max(r) FILTER (WHERE age = 9) AS m9, max(r) FILTER (WHERE age = 10) AS m10, max(r) FILTER (WHERE age = 11) AS m11,
  max(r) FILTER (WHERE age = 12) AS m12
FROM cell GROUP BY cohort, cohort_size
