-- Monthly purchase cohorts up to the latest month with a completed order.
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, sum(price) AS value FROM l GROUP BY order_id),
co AS (
  SELECT s.user_id, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month, coalesce(v.value, 0) AS value
  FROM shop_orders s LEFT JOIN v USING (order_id)
  WHERE approved_at IS NOT NULL AND lower(trim(status)) NOT IN ('canceled', 'unavailable')
), first AS (SELECT user_id, min(month) AS cohort FROM co GROUP BY user_id),
lim AS (SELECT max(month) AS as_of_month FROM co),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort),
spine AS (
  SELECT s.cohort, s.cohort_size,
    unnest(range(0, CAST(date_diff('month', s.cohort, l.as_of_month) AS INTEGER) + 1)) AS age
  FROM sizes s, lim l WHERE s.cohort <= l.as_of_month
), act AS (
  SELECT f.cohort, CAST(date_diff('month', f.cohort, co.month) AS INTEGER) AS age, count(DISTINCT co.user_id) AS active_users,
    sum(value) AS revenue
  FROM co JOIN first f USING (user_id) GROUP BY 1, 2
)
SELECT s.cohort, CAST(s.age AS INTEGER) AS age, CAST(s.cohort_size AS BIGINT) AS cohort_size,
  CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users, coalesce(a.active_users, 0) / s.cohort_size AS retention,
  CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM spine s LEFT JOIN act a ON a.cohort = s.cohort AND a.age = s.age
