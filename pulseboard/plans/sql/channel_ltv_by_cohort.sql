-- Cumulative revenue per user by install month, channel and months since install.
WITH u AS (
  SELECT user_id, coalesce(lower(trim(channel)), 'unknown') AS channel,
    CAST(date_trunc('month', timezone('UTC', registered_at)) AS DATE) AS cohort FROM app_users
), v AS (SELECT order_id, sum(price) AS value FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
o AS (
  SELECT user_id, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month, coalesce(value, 0) AS value
  FROM shop_orders LEFT JOIN v USING (order_id) WHERE lower(trim(status)) NOT IN ('canceled', 'unavailable')
), lim AS (SELECT min(month) AS lo, max(month) AS hi FROM o),
k AS (SELECT month AS cohort, lower(trim(channel)) AS channel, sum(cost) AS cost FROM channel_costs GROUP BY ALL),
s AS (SELECT cohort, channel, count(*) AS users FROM u GROUP BY ALL),
a AS (
  SELECT s.*, lo, CAST(unnest(generate_series(0, datediff('month', cohort, hi))) AS INTEGER) AS age FROM s, lim WHERE cohort <= hi
), r AS (
  SELECT cohort, channel, datediff('month', cohort, month) AS age, sum(value) AS value
  FROM o JOIN u USING (user_id) WHERE month >= cohort GROUP BY ALL
)
SELECT a.cohort, a.channel, a.age, users,
  CAST(sum(coalesce(value, 0)) OVER (PARTITION BY a.cohort, a.channel ORDER BY a.age) AS DECIMAL(18, 2)) AS revenue,
  CAST(revenue AS DOUBLE) / users AS revenue_per_user, CAST(cost AS DOUBLE) / users AS cost_per_user, a.cohort >= lo AS complete
FROM a LEFT JOIN r ON r.cohort = a.cohort AND r.channel = a.channel AND r.age = a.age
LEFT JOIN k ON k.cohort = a.cohort AND k.channel = a.channel
