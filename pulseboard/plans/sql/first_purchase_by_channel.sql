-- Time to, and value of, the first purchase of users installed in the activity year.
WITH u AS (
  SELECT user_id, registered_at, coalesce(lower(trim(channel)), 'unknown') AS channel FROM app_users
  WHERE registered_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND registered_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
), v AS (SELECT order_id, sum(price) AS value FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
f AS (
  SELECT u.user_id, (epoch_us(purchased_at) - epoch_us(registered_at)) / 86400000000 AS days, coalesce(value, 0) AS value
  FROM u JOIN shop_orders o USING (user_id) LEFT JOIN v USING (order_id)
  WHERE lower(trim(status)) NOT IN ('canceled', 'unavailable') AND purchased_at >= registered_at
  QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY purchased_at, order_id) = 1
)
SELECT channel, count(*) AS users, count(f.user_id) AS buyers, quantile_cont(days, 0.5) AS median_days,
  quantile_cont(CAST(value AS DOUBLE), 0.5) AS median_value
FROM u LEFT JOIN f USING (user_id) GROUP BY channel
